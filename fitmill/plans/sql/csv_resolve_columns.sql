SELECT source, file_name, unnest(required) AS column_name, unnest(found_at) - 1 AS field_no,
  list_count(found_at) = 9 AS file_ok
FROM {{trip_split_lines}} WHERE is_first
