-- Predictions are 0 or 1 at a plausible rate.
SELECT count(*) AS fact_rows, count(*) FILTER (WHERE predicted_risk IS NULL OR predicted_risk NOT IN (0, 1)) AS invalid,
  avg(predicted_risk) FILTER (WHERE predicted_risk IN (0, 1)) AS positive_rate,
  coalesce(count(*) > 0 AND count(*) FILTER (WHERE predicted_risk IS NULL OR predicted_risk NOT IN (0, 1)) = 0
    AND avg(predicted_risk) FILTER (WHERE predicted_risk IN (0, 1)) > 0.01
    AND avg(predicted_risk) FILTER (WHERE predicted_risk IN (0, 1)) < 0.6, false) AS passed
FROM fact_student_scores
