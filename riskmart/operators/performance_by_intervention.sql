-- Students, exact mean overall score and actual at-risk count per intervention member.
WITH per AS (
  SELECT intervention_id, count(*) AS n, CAST(sum(math_score + reading_score + writing_score) AS BIGINT) AS s,
         count(math_score + reading_score + writing_score) AS scored,
         count(*) FILTER (WHERE coalesce(math_score < 50, false) OR coalesce(reading_score < 50, false)) AS at_risk
  FROM fact_student_scores WHERE intervention_id IS NOT NULL GROUP BY intervention_id
), g AS (
  SELECT lower(trim(d.lunch_type)) AS kl, lower(trim(d.test_preparation_course)) AS kp,
         min({'l': trim(d.lunch_type), 'p': trim(d.test_preparation_course)}) AS sp,
         sum(n) AS n, sum(s) AS s, sum(scored) AS scored, sum(at_risk) AS at_risk
  FROM per JOIN dim_interventions d USING (intervention_id) GROUP BY 1, 2
)
SELECT sp.l AS lunch_type, sp.p AS test_preparation_course, CAST(n AS BIGINT) AS total_students,
  CASE WHEN scored > 0 THEN CAST((200 * s + 3 * scored) // (6 * scored) AS DOUBLE) / 100 END AS average_overall_score,
  CAST(at_risk AS BIGINT) AS at_risk_students
FROM g
