-- Per model version: confusion cells, precision, recall and AUC.
WITH fact_outcomes AS (SELECT model_version, CASE WHEN coalesce(math_score < 50, false) OR coalesce(reading_score < 50, false) THEN 1 ELSE 0 END AS actual, predicted_risk AS predicted FROM fact_student_scores WHERE predicted_risk IN (0, 1)),
c AS (SELECT model_version, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn
      FROM fact_outcomes GROUP BY model_version)
SELECT model_version, tp, fp, tn, fn,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN
    (tp::DOUBLE * tn + 0.5 * (tp::DOUBLE * fp + fn::DOUBLE * tn)) / ((tp + fn)::DOUBLE * (tn + fp)) END AS roc_auc
FROM c
