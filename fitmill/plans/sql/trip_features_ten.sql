SELECT id,
  x[1] AS vendor_id, x[2] AS passenger_count, x[3] AS pickup_longitude,
  x[4] AS pickup_latitude, x[5] AS dropoff_longitude, x[6] AS dropoff_latitude,
  x[7] AS flag, x[8] AS pickup_hour, x[9] AS pickup_weekday, x[10] AS distance_km, label
FROM {{trip_examples}}
