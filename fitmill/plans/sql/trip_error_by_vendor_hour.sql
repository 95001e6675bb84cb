SELECT run_name, vendor_id, hour(pickup_datetime)::INT AS pickup_hour, count(*) AS n_pairs,
  avg(label) AS mean_label, avg(estimate) AS mean_prediction, sqrt(avg(residual ^ 2)) AS rmse,
  avg(abs(residual)) AS mae
FROM {{estimate_pairs}} WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL
