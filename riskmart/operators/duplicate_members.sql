-- Natural keys held by more than one dimension member.
SELECT 'demographics' AS dimension, [lower(trim(gender)), lower(trim(race_ethnicity)), lower(trim(parental_education))] AS key_values,
  count(*) AS members, list(demographic_id ORDER BY demographic_id) AS member_ids
FROM dim_demographics GROUP BY lower(trim(gender)), lower(trim(race_ethnicity)), lower(trim(parental_education)) HAVING count(*) > 1
UNION ALL
SELECT 'interventions', [lower(trim(lunch_type)), lower(trim(test_preparation_course))], count(*), list(intervention_id ORDER BY intervention_id)
FROM dim_interventions GROUP BY lower(trim(lunch_type)), lower(trim(test_preparation_course)) HAVING count(*) > 1
