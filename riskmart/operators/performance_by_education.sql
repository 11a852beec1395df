-- Students and exact mean overall score per parental education level.
WITH j AS (
  SELECT lower(trim(d.parental_education)) AS k, trim(d.parental_education) AS t,
         f.math_score + f.reading_score + f.writing_score AS total
  FROM fact_student_scores f JOIN dim_demographics d ON f.demographic_id = d.demographic_id
), g AS (
  SELECT k, min(t) AS parental_education, count(*) AS total_students, CAST(sum(total) AS BIGINT) AS s, count(total) AS n FROM j GROUP BY k
)
SELECT parental_education, total_students,
  CASE WHEN n > 0 THEN CAST((200 * s + 3 * n) // (6 * n) AS DOUBLE) / 100 END AS average_overall_score
FROM g
