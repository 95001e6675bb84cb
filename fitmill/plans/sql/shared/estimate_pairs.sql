-- Each finite estimate of a trip with a duration; `is_latest` marks one per run and trip.
SELECT *, trip_duration::DOUBLE AS label, label - estimate AS residual,
  row_number() OVER (PARTITION BY run_name, id ORDER BY scored_at DESC, estimate DESC) = 1 is_latest
FROM trip_estimates JOIN (SELECT DISTINCT * FROM trips) USING (id)
WHERE isfinite(estimate) AND trip_duration IS NOT NULL
