-- Fact rows with the attributes of their demographic member.
SELECT f.student_id, f.demographic_id, d.gender, d.race_ethnicity, d.parental_education, f.math_score, f.reading_score, f.writing_score
FROM fact_student_scores f JOIN dim_demographics d ON f.demographic_id = d.demographic_id
