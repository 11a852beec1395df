-- Surrogate and natural keys that are not unique.
SELECT 'dim_demographics' AS table_name, 'demographic_id' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT demographic_id, count(*) AS n FROM dim_demographics WHERE demographic_id IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'dim_demographics' AS table_name, 'gender,race_ethnicity,parental_education' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT lower(trim(gender)) AS k0, lower(trim(race_ethnicity)) AS k1, lower(trim(parental_education)) AS k2, count(*) AS n FROM dim_demographics WHERE gender IS NOT NULL AND race_ethnicity IS NOT NULL AND parental_education IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'dim_interventions' AS table_name, 'intervention_id' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT intervention_id, count(*) AS n FROM dim_interventions WHERE intervention_id IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'dim_interventions' AS table_name, 'lunch_type,test_preparation_course' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT lower(trim(lunch_type)) AS k0, lower(trim(test_preparation_course)) AS k1, count(*) AS n FROM dim_interventions WHERE lunch_type IS NOT NULL AND test_preparation_course IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'fact_student_scores' AS table_name, 'student_id' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT student_id, count(*) AS n FROM fact_student_scores WHERE student_id IS NOT NULL GROUP BY ALL)
UNION ALL
SELECT 'at_risk_report' AS table_name, 'log_id' AS key_name, count(*) FILTER (WHERE n > 1) AS duplicated_values, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows FROM (SELECT log_id, count(*) AS n FROM at_risk_report WHERE log_id IS NOT NULL GROUP BY ALL)
