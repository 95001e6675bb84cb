SELECT run_name, pickup_datetime::DATE AS pickup_date, count(*) AS n_pairs,
  sqrt(avg(residual ^ 2)) AS rmse, avg(abs(residual)) AS mae
FROM {{estimate_pairs}} WHERE pickup_datetime IS NOT NULL GROUP BY ALL
