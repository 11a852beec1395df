-- Merged-away members mapped to the smallest id of their group.
SELECT 'demographics' AS dimension, demographic_id AS old_id,
  min(demographic_id) OVER (PARTITION BY lower(trim(gender)), lower(trim(race_ethnicity)), lower(trim(parental_education))) AS survivor_id
FROM dim_demographics QUALIFY old_id <> survivor_id
UNION ALL
SELECT 'interventions', intervention_id,
  min(intervention_id) OVER (PARTITION BY lower(trim(lunch_type)), lower(trim(test_preparation_course)))
FROM dim_interventions QUALIFY intervention_id <> min(intervention_id) OVER (PARTITION BY lower(trim(lunch_type)), lower(trim(test_preparation_course)))
