SELECT term AS feature, count(*) AS n_rows, avg(v) AS mean_value,
  stddev_samp(v) AS sample_deviation, stddev_pop(v) AS population_deviation
FROM {{card_values}} JOIN {{card_terms}} USING (place) GROUP BY term
