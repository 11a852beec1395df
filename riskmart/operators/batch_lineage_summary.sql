-- Per load: rows, load times, source files and model versions.
SELECT lower(batch_id) AS batch_id, count(*) AS fact_rows, min(load_date) AS first_load, max(load_date) AS last_load,
  coalesce(list(DISTINCT source_file ORDER BY source_file) FILTER (WHERE source_file IS NOT NULL), []) AS source_files,
  coalesce(list(DISTINCT model_version ORDER BY model_version) FILTER (WHERE model_version IS NOT NULL), []) AS model_versions,
  count(*) FILTER (WHERE predicted_risk = 1) AS predicted_at_risk
FROM fact_student_scores GROUP BY lower(batch_id)
