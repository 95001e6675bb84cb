-- All finished trips with their features and label.
WITH raw_trips AS (FROM trips)
SELECT *, trip_duration::DOUBLE AS label FROM {{trip_features}}
