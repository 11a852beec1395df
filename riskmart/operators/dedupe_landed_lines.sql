-- The landing table with each line stored once.
SELECT landing_id, line_no, any_value(gender) AS gender, any_value(race_ethnicity) AS race_ethnicity, any_value(parental_education) AS parental_education, any_value(lunch_type) AS lunch_type, any_value(test_preparation_course) AS test_preparation_course, any_value(math_score) AS math_score, any_value(reading_score) AS reading_score, any_value(writing_score) AS writing_score, any_value(overflow) AS overflow FROM score_records GROUP BY landing_id, line_no
