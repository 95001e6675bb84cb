SELECT id, plain_km, distance_km FROM {{finished_trips}}
