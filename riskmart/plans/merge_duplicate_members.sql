-- Every fact row with its member keys repointed to the surviving member.
WITH dm AS (SELECT demographic_id AS old_id, min(demographic_id) OVER (PARTITION BY lower(trim(gender)), lower(trim(race_ethnicity)), lower(trim(parental_education))) AS sid FROM dim_demographics),
im AS (SELECT intervention_id AS old_id, min(intervention_id) OVER (PARTITION BY lower(trim(lunch_type)), lower(trim(test_preparation_course))) AS sid FROM dim_interventions)
SELECT f.student_id, coalesce(dm.sid, f.demographic_id) AS demographic_id, coalesce(im.sid, f.intervention_id) AS intervention_id,
  f.math_score, f.reading_score, f.writing_score, f.predicted_risk, f.batch_id, f.load_date, f.source_file, f.model_version
FROM fact_student_scores f LEFT JOIN dm ON dm.old_id = f.demographic_id LEFT JOIN im ON im.old_id = f.intervention_id
