-- The lines of labelled and unlabelled trip files, split, with the columns that each requires.
WITH lines AS (
  SELECT 'trip_lines' AS source, * FROM trip_lines
  UNION ALL SELECT 'unlabeled_trip_lines', * FROM unlabeled_trip_lines)
SELECT *,
  ['vendor_id', 'passenger_count', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
   'dropoff_latitude', 'pickup_datetime', 'store_and_fwd_flag',
   if(source = 'trip_lines', 'trip_duration', 'id')] AS required,
  [list_position(names, name) FOR name IN required] AS found_at
FROM {{split_lines}}
