-- All warehouse checks with a pass or fail each.
WITH nn AS (SELECT 'dim_demographics' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_rows FROM dim_demographics
UNION ALL
SELECT 'dim_demographics' AS table_name, 'race_ethnicity' AS column_name, count(*) FILTER (WHERE race_ethnicity IS NULL) AS null_rows FROM dim_demographics
UNION ALL
SELECT 'dim_demographics' AS table_name, 'parental_education' AS column_name, count(*) FILTER (WHERE parental_education IS NULL) AS null_rows FROM dim_demographics
UNION ALL
SELECT 'dim_interventions' AS table_name, 'lunch_type' AS column_name, count(*) FILTER (WHERE lunch_type IS NULL) AS null_rows FROM dim_interventions
UNION ALL
SELECT 'dim_interventions' AS table_name, 'test_preparation_course' AS column_name, count(*) FILTER (WHERE test_preparation_course IS NULL) AS null_rows FROM dim_interventions
UNION ALL
SELECT 'fact_student_scores' AS table_name, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS null_rows FROM fact_student_scores
UNION ALL
SELECT 'fact_student_scores' AS table_name, 'load_date' AS column_name, count(*) FILTER (WHERE load_date IS NULL) AS null_rows FROM fact_student_scores),
uq AS (SELECT 'dim_demographics' AS table_name, 'demographic_id' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT demographic_id, count(*) AS n FROM dim_demographics WHERE demographic_id IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'dim_demographics' AS table_name, 'gender,race_ethnicity,parental_education' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT lower(trim(gender)) AS k0, lower(trim(race_ethnicity)) AS k1, lower(trim(parental_education)) AS k2, count(*) AS n FROM dim_demographics WHERE gender IS NOT NULL AND race_ethnicity IS NOT NULL AND parental_education IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'dim_interventions' AS table_name, 'intervention_id' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT intervention_id, count(*) AS n FROM dim_interventions WHERE intervention_id IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'dim_interventions' AS table_name, 'lunch_type,test_preparation_course' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT lower(trim(lunch_type)) AS k0, lower(trim(test_preparation_course)) AS k1, count(*) AS n FROM dim_interventions WHERE lunch_type IS NOT NULL AND test_preparation_course IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'fact_student_scores' AS table_name, 'student_id' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT student_id, count(*) AS n FROM fact_student_scores WHERE student_id IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'at_risk_report' AS table_name, 'log_id' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT log_id, count(*) AS n FROM at_risk_report WHERE log_id IS NOT NULL GROUP BY ALL)),
dm AS (SELECT 'dim_demographics' AS table_name, 'gender' AS column_name, 'max_length' AS rule, CAST(50 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(gender) > 50) AS violations FROM dim_demographics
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
SELECT 'fact_student_scores', 'batch_id', 'uuid', CAST(NULL AS INTEGER), count(*) FILTER (WHERE batch_id IS NOT NULL AND NOT regexp_full_match(batch_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) FROM fact_student_scores)
SELECT 'not_null' AS check_name, table_name, column_name AS target, CAST(null_rows AS BIGINT) AS violations, null_rows = 0 AS passed FROM nn
UNION ALL SELECT 'unique', table_name, key_name, CAST(excess_rows AS BIGINT), excess_rows = 0 FROM uq
UNION ALL SELECT 'foreign_key', 'fact_student_scores', 'demographic_id', count(*), count(*) = 0 FROM fact_student_scores f
  WHERE f.demographic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_demographics d WHERE d.demographic_id = f.demographic_id)
UNION ALL SELECT 'foreign_key', 'fact_student_scores', 'intervention_id', count(*), count(*) = 0 FROM fact_student_scores f
  WHERE f.intervention_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_interventions d WHERE d.intervention_id = f.intervention_id)
UNION ALL SELECT 'domain', table_name, column_name, CAST(violations AS BIGINT), violations = 0 FROM dm
