-- At-risk log rows whose student key is gone or now holds other scores.
SELECT r.log_id, r.student_id, CASE WHEN f.student_id IS NULL THEN 'missing' ELSE 'changed' END AS reason
FROM at_risk_report r LEFT JOIN fact_student_scores f ON f.student_id = r.student_id
WHERE f.student_id IS NULL OR r.math_score IS DISTINCT FROM f.math_score OR r.reading_score IS DISTINCT FROM f.reading_score
