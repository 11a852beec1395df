-- New at-risk log rows for current facts scoring below 50, logged at the fixed run time.
SELECT (SELECT coalesce(max(log_id), 0) FROM at_risk_report) + row_number() OVER (ORDER BY student_id) AS log_id,
  TIMESTAMP '2026-06-23 05:00:00' AS log_date, student_id, math_score, reading_score, 'Math/Reading Support Required' AS intervention_needed
FROM fact_student_scores WHERE coalesce(math_score < 50, false) OR coalesce(reading_score < 50, false)
