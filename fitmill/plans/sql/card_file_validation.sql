SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_data) AS n_header_lines,
  count(*) FILTER (is_bad) AS n_bad_lines, min(line_no) FILTER (is_bad) AS first_bad_line_no,
  n_bad_lines = 0 AS accepted
FROM {{card_split_lines}} GROUP BY file_name
