-- Every labelled trip line read by position, with its status.
SELECT file_name, line_no, is_data, fields[1] AS id, numbers, strict_times[3] AS pickup_datetime,
  (upper(trimmed[10]) = 'Y')::DOUBLE AS flag, numbers[11] AS label,
  CASE WHEN len(fields) < 11 THEN 'short_line'
       WHEN strict_times[3] IS NULL THEN 'bad_time'
       WHEN list_count(list_select(numbers, [2, 5, 6, 7, 8, 9, 11])) < 7 THEN 'bad_number'
       ELSE 'kept' END AS status
FROM {{trip_split_lines}} WHERE source = 'trip_lines'
