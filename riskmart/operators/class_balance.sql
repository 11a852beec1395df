-- Training rows per label and the positive rate.
WITH lines AS (
  SELECT landing_id, line_no, any_value(gender) AS gender, any_value(race_ethnicity) AS race_ethnicity, any_value(parental_education) AS parental_education, any_value(lunch_type) AS lunch_type, any_value(test_preparation_course) AS test_preparation_course, any_value(math_score) AS math_score, any_value(reading_score) AS reading_score, any_value(writing_score) AS writing_score, any_value(overflow) AS overflow
  FROM score_records GROUP BY landing_id, line_no
),
parsed AS (
  SELECT landing_id, line_no,
    CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender,
    CASE WHEN race_ethnicity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE race_ethnicity END AS race_ethnicity,
    CASE WHEN parental_education IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE parental_education END AS parental_education,
    CASE WHEN lunch_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lunch_type END AS lunch_type,
    CASE WHEN test_preparation_course IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE test_preparation_course END AS test_preparation_course,
    CASE WHEN regexp_full_match(trim(CASE WHEN math_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE math_score END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(CASE WHEN math_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE math_score END) AS DOUBLE) END AS math_score,
    CASE WHEN regexp_full_match(trim(CASE WHEN reading_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reading_score END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(CASE WHEN reading_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reading_score END) AS DOUBLE) END AS reading_score,
    CASE WHEN regexp_full_match(trim(CASE WHEN writing_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE writing_score END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(CASE WHEN writing_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE writing_score END) AS DOUBLE) END AS writing_score,
    (coalesce(trim(CASE WHEN math_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE math_score END) IS NOT NULL AND NOT regexp_full_match(trim(CASE WHEN math_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE math_score END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) OR coalesce(trim(CASE WHEN reading_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reading_score END) IS NOT NULL AND NOT regexp_full_match(trim(CASE WHEN reading_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reading_score END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) OR coalesce(trim(CASE WHEN writing_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE writing_score END) IS NOT NULL AND NOT regexp_full_match(trim(CASE WHEN writing_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE writing_score END), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS non_numeric,
    overflow
  FROM lines
),
counts AS (
  SELECT landing_id, count(*) AS lines,
    count(*) FILTER (WHERE overflow IS NOT NULL) AS extra_field_lines,
    count(*) FILTER (WHERE non_numeric) AS non_numeric_lines,
    count(*) FILTER (WHERE (math_score IS NOT NULL AND reading_score IS NOT NULL AND writing_score IS NOT NULL) AND (gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL OR lunch_type IS NULL OR test_preparation_course IS NULL)) AS null_category_lines,
    count(*) FILTER (WHERE (math_score IS NOT NULL AND reading_score IS NOT NULL AND writing_score IS NOT NULL) AND (coalesce(length(trim(gender)) > 50, false) OR coalesce(length(trim(race_ethnicity)) > 50, false) OR coalesce(length(trim(parental_education)) > 100, false) OR coalesce(length(trim(lunch_type)) > 50, false) OR coalesce(length(trim(test_preparation_course)) > 50, false))) AS over_length_lines,
    count(*) FILTER (WHERE (math_score IS NOT NULL AND reading_score IS NOT NULL AND writing_score IS NOT NULL)) AS kept_lines,
    count(*) FILTER (WHERE NOT (math_score IS NOT NULL AND reading_score IS NOT NULL AND writing_score IS NOT NULL)) AS null_score_lines
  FROM parsed GROUP BY landing_id
),
status AS (
  SELECT f.landing_id, f.file_name, f.landed_at,
    CAST(len(string_split(CASE WHEN starts_with(f.header_line, chr(65279)) THEN substr(f.header_line, 2) ELSE f.header_line END, ',')) AS INTEGER) AS header_fields,
    coalesce(c.lines, 0) AS lines, coalesce(c.extra_field_lines, 0) AS extra_field_lines,
    coalesce(c.non_numeric_lines, 0) AS non_numeric_lines, coalesce(c.null_category_lines, 0) AS null_category_lines,
    coalesce(c.over_length_lines, 0) AS over_length_lines, coalesce(c.kept_lines, 0) AS kept_lines,
    coalesce(c.null_score_lines, 0) AS null_score_lines
  FROM landed_files f LEFT JOIN counts c USING (landing_id)
),
decided AS (
  SELECT *, (header_fields = 8 AND extra_field_lines = 0 AND non_numeric_lines = 0) AS parseable,
    (header_fields = 8 AND extra_field_lines = 0 AND non_numeric_lines = 0 AND null_category_lines = 0
     AND over_length_lines = 0 AND kept_lines > 0) AS accepted
  FROM status
),
ts AS (SELECT CASE WHEN coalesce(p.math_score < 50, false) OR coalesce(p.reading_score < 50, false) THEN 1 ELSE 0 END AS y FROM parsed p JOIN decided d USING (landing_id) WHERE d.parseable)
SELECT count(*) FILTER (WHERE y = 0) AS not_at_risk, count(*) FILTER (WHERE y = 1) AS at_risk,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE y = 1))::DOUBLE / count(*) END AS at_risk_rate FROM ts
