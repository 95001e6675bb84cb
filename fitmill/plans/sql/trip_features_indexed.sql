SELECT id, x[1] AS vendor_id, x[2] AS passenger_count, pickup_longitude, pickup_latitude,
  dropoff_longitude, dropoff_latitude, flag_index::DOUBLE AS flag_index, x[8] AS pickup_hour,
  plain_km, label
FROM {{finished_trips}} JOIN {{flag_index}} USING (store_and_fwd_flag)
WHERE len([v FOR v IN x[1:9] IF isfinite(v)]) = 9
