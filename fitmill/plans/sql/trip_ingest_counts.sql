SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_data) AS n_header_lines,
  count(*) FILTER (is_data AND placed.status = 'kept') AS n_positional,
  count(*) FILTER (named.status = 'kept') AS n_by_name,
  count(*) FILTER (named.status = 'kept' AND placed.status = 'kept') AS n_both,
  count(*) FILTER (named.status <> 'kept' AND placed.status <> 'kept') AS n_neither
FROM {{lines_by_position}} placed
LEFT JOIN (FROM {{lines_by_name}} WHERE source = 'trip_lines') named USING (file_name, line_no)
GROUP BY file_name
