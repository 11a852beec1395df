-- Actual and predicted at-risk counts and rates per gender and race/ethnicity group.
WITH per AS (
  SELECT demographic_id, count(*) AS n,
         count(*) FILTER (WHERE coalesce(math_score < 50, false) OR coalesce(reading_score < 50, false)) AS actual,
         count(*) FILTER (WHERE predicted_risk = 1) AS predicted,
         count(*) FILTER (WHERE predicted_risk IN (0, 1)) AS with_prediction
  FROM fact_student_scores WHERE demographic_id IS NOT NULL GROUP BY demographic_id
), g AS (
  SELECT lower(trim(d.gender)) AS kg, lower(trim(d.race_ethnicity)) AS kr,
         min({'g': trim(d.gender), 'r': trim(d.race_ethnicity)}) AS sp,
         CAST(sum(n) AS BIGINT) AS students, CAST(sum(actual) AS BIGINT) AS actual_at_risk,
         CAST(sum(predicted) AS BIGINT) AS predicted_at_risk, CAST(sum(with_prediction) AS BIGINT) AS with_prediction
  FROM per JOIN dim_demographics d USING (demographic_id) GROUP BY 1, 2
)
SELECT sp.g AS gender, sp.r AS race_ethnicity, students, actual_at_risk, predicted_at_risk,
  CASE WHEN students > 0 THEN actual_at_risk::DOUBLE / students END AS actual_rate,
  CASE WHEN with_prediction > 0 THEN predicted_at_risk::DOUBLE / with_prediction END AS predicted_rate
FROM g
