-- The table `raw_trips` with both distances, the tidied flag and the ten tree features as `x`.
SELECT *,
  CASE WHEN isnan(a) THEN a WHEN sqrt(a) <= 1 THEN 2 * 6371e0 * asin(sqrt(a)) END AS plain_km,
  CASE WHEN isnan(a) THEN a
       WHEN sqrt(a + 1e-15) <= 1 THEN 2 * 6371.0088e0 * asin(sqrt(a + 1e-15)) END AS distance_km,
  [vendor_id, passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude,
   dropoff_latitude, (tidy_flag NOT IN ('N', '0', 'FALSE', ''))::INT, hour(pickup_datetime),
   isodow(pickup_datetime) - 1, distance_km]::DOUBLE[] AS x
FROM (
  SELECT *,
    upper(regexp_replace(
      coalesce(store_and_fwd_flag, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS tidy_flag,
    CASE WHEN NOT (isinf(pickup_longitude) OR isinf(pickup_latitude)
                   OR isinf(dropoff_longitude) OR isinf(dropoff_latitude))
         THEN greatest(0, sin(radians(dropoff_latitude - pickup_latitude) / 2) ^ 2
              + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                * sin(radians(dropoff_longitude - pickup_longitude) / 2) ^ 2) END AS a
  FROM raw_trips)
