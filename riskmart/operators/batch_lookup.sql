-- Fact rows of one load, batch id compared ignoring case.
SELECT student_id, batch_id, load_date, source_file, model_version FROM fact_student_scores
WHERE lower(batch_id) = lower('a9e3c5d1-2f7b-4a60-b8c4-5e1d0f3a7b92')
