-- Archive name, header and distinct lines of every landing for the fixed run date and batch.
SELECT f.landing_id, '2026-06-23_5f0c9a2e_' || f.file_name AS archive_name, f.header_line,
  (SELECT count(DISTINCT s.line_no) FROM score_records s WHERE s.landing_id = f.landing_id) AS data_lines
FROM landed_files f
