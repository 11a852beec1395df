-- Precision, recall, F1 and support per class, accuracy and averages.
WITH fact_outcomes AS (SELECT model_version, CASE WHEN coalesce(math_score < 50, false) OR coalesce(reading_score < 50, false) THEN 1 ELSE 0 END AS actual, predicted_risk AS predicted FROM fact_student_scores WHERE predicted_risk IN (0, 1)),
c AS (SELECT count(*) FILTER (WHERE actual = 0 AND predicted = 0)::DOUBLE AS tn, count(*) FILTER (WHERE actual = 0 AND predicted = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE actual = 1 AND predicted = 0)::DOUBLE AS fn, count(*) FILTER (WHERE actual = 1 AND predicted = 1)::DOUBLE AS tp FROM fact_outcomes),
m AS (SELECT *, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
             CASE WHEN n > 0 THEN s0 / n ELSE 0 END AS w0, CASE WHEN n > 0 THEN s1 / n ELSE 0 END AS w1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tn + tp) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, CAST(n AS BIGINT) FROM f
