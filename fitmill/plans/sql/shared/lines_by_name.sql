-- Every trip data line read by column name, with its ten features and its status.
WITH raw_trips AS (
  SELECT source, file_name, line_no, line, found_at, len(fields) AS n_fields,
    numbers[found_at[1]] AS vendor_id, numbers[found_at[2]] AS passenger_count,
    numbers[found_at[3]] AS pickup_longitude, numbers[found_at[4]] AS pickup_latitude,
    numbers[found_at[5]] AS dropoff_longitude, numbers[found_at[6]] AS dropoff_latitude,
    lenient_times[found_at[7]] AS pickup_datetime, fields[found_at[8]] AS store_and_fwd_flag,
    numbers[found_at[9]] AS label, fields[found_at[9]] AS id
  FROM {{trip_split_lines}} WHERE is_data)
SELECT *,
  CASE WHEN list_count(found_at) < 9 THEN 'missing_column'
       WHEN n_fields < list_max(found_at) THEN 'short_line'
       WHEN pickup_datetime IS NULL THEN 'bad_time'
       WHEN list_count(x[1:6]) < 6 OR (source = 'trip_lines' AND label IS NULL) THEN 'bad_number'
       WHEN x[10] IS NULL THEN 'no_distance'
       ELSE 'kept' END AS status
FROM {{trip_features}}
