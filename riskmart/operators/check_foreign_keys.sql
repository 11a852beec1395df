-- Fact keys that point to no dimension row.
SELECT 'demographic_id' AS column_name, f.demographic_id AS missing_id, count(*) AS fact_rows
FROM fact_student_scores f WHERE f.demographic_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_demographics d WHERE d.demographic_id = f.demographic_id)
GROUP BY f.demographic_id
UNION ALL
SELECT 'intervention_id', f.intervention_id, count(*)
FROM fact_student_scores f WHERE f.intervention_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_interventions d WHERE d.intervention_id = f.intervention_id)
GROUP BY f.intervention_id
