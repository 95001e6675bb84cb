WITH lines AS (
  SELECT 'card_lines' AS source, * FROM card_lines
  UNION ALL SELECT 'trip_lines', * FROM trip_lines
  UNION ALL SELECT 'unlabeled_trip_lines', * FROM unlabeled_trip_lines),
split AS {{split_lines}},
header_fields AS (
  SELECT source, file_name, unnest(range(len(fields))) AS field_no, unnest(fields) AS column_name
  FROM split WHERE is_first),
field_values AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[+-]?\d+') THEN v END AS digits
  FROM (
    SELECT source, file_name, unnest(range(len(fields))) AS field_no, unnest(trimmed) AS v,
      unnest(numbers) AS as_number, unnest(lenient_times) AS as_time
    FROM split WHERE is_data)
  WHERE v <> '')
SELECT source, file_name, field_no::INT AS field_no, column_name, count(v) AS n_values,
  CASE n_values
    WHEN 0 THEN 'string'
    WHEN count(try_cast(digits AS INT)) THEN 'int'
    WHEN count(try_cast(digits AS BIGINT)) THEN 'bigint'
    WHEN count(as_number) THEN 'double'
    WHEN count(as_time) FILTER (v LIKE '%-%:%:%') THEN 'timestamp'
    ELSE 'string' END AS inferred_type
FROM header_fields LEFT JOIN field_values USING (source, file_name, field_no)
GROUP BY source, file_name, field_no, column_name
