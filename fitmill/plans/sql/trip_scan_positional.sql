SELECT file_name, line_no, id, numbers[2] AS vendor_id, numbers[5] AS passenger_count,
  numbers[6] AS pickup_longitude, numbers[7] AS pickup_latitude,
  numbers[8] AS dropoff_longitude, numbers[9] AS dropoff_latitude,
  hour(pickup_datetime)::DOUBLE AS pickup_hour, flag, label
FROM {{lines_by_position}} WHERE is_data AND status = 'kept'
