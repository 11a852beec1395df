-- Text longer than its declared length; batch ids not in UUID form.
SELECT 'dim_demographics' AS table_name, 'gender' AS column_name, 'max_length' AS rule, CAST(50 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(gender) > 50) AS violations FROM dim_demographics
UNION ALL
SELECT 'dim_demographics' AS table_name, 'race_ethnicity' AS column_name, 'max_length' AS rule, CAST(50 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(race_ethnicity) > 50) AS violations FROM dim_demographics
UNION ALL
SELECT 'dim_demographics' AS table_name, 'parental_education' AS column_name, 'max_length' AS rule, CAST(100 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(parental_education) > 100) AS violations FROM dim_demographics
UNION ALL
SELECT 'dim_interventions' AS table_name, 'lunch_type' AS column_name, 'max_length' AS rule, CAST(50 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(lunch_type) > 50) AS violations FROM dim_interventions
UNION ALL
SELECT 'dim_interventions' AS table_name, 'test_preparation_course' AS column_name, 'max_length' AS rule, CAST(50 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(test_preparation_course) > 50) AS violations FROM dim_interventions
UNION ALL
SELECT 'fact_student_scores' AS table_name, 'source_file' AS column_name, 'max_length' AS rule, CAST(255 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(source_file) > 255) AS violations FROM fact_student_scores
UNION ALL
SELECT 'fact_student_scores' AS table_name, 'model_version' AS column_name, 'max_length' AS rule, CAST(64 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(model_version) > 64) AS violations FROM fact_student_scores
UNION ALL
SELECT 'at_risk_report' AS table_name, 'intervention_needed' AS column_name, 'max_length' AS rule, CAST(50 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(intervention_needed) > 50) AS violations FROM at_risk_report
UNION ALL
SELECT 'fact_student_scores', 'batch_id', 'uuid', CAST(NULL AS INTEGER), count(*) FILTER (WHERE batch_id IS NOT NULL AND NOT regexp_full_match(batch_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) FROM fact_student_scores
