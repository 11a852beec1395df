-- Exact ROC AUC of stored predictions, ties counting one half.
WITH fact_outcomes AS (SELECT model_version, CASE WHEN coalesce(math_score < 50, false) OR coalesce(reading_score < 50, false) THEN 1 ELSE 0 END AS actual, predicted_risk AS predicted FROM fact_student_scores WHERE predicted_risk IN (0, 1)),
pos AS (SELECT predicted AS s FROM fact_outcomes WHERE actual = 1), neg AS (SELECT predicted AS s FROM fact_outcomes WHERE actual = 0)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
  CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
    (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) FROM pos p, neg n)
    / ((SELECT count(*) FROM pos)::DOUBLE * (SELECT count(*) FROM neg)) END AS roc_auc
