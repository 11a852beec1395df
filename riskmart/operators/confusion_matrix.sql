-- Stored predictions against actual labels, four cells.
WITH fact_outcomes AS (SELECT model_version, CASE WHEN coalesce(math_score < 50, false) OR coalesce(reading_score < 50, false) THEN 1 ELSE 0 END AS actual, predicted_risk AS predicted FROM fact_student_scores WHERE predicted_risk IN (0, 1))
SELECT a AS actual, p AS predicted, (SELECT count(*) FROM fact_outcomes WHERE actual = a AND predicted = p) AS row_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(a, p)
