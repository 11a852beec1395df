-- Nulls in the columns that must always be filled.
SELECT 'dim_demographics' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_rows FROM dim_demographics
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
SELECT 'fact_student_scores' AS table_name, 'load_date' AS column_name, count(*) FILTER (WHERE load_date IS NULL) AS null_rows FROM fact_student_scores
