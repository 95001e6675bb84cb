WITH latest AS (SELECT run_name, id, abs(residual) AS miss FROM {{estimate_pairs}} WHERE is_latest)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_shared,
  count(*) FILTER (a.miss < b.miss) AS a_closer, count(*) FILTER (b.miss < a.miss) AS b_closer,
  avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
  sqrt(avg(a.miss ^ 2)) AS rmse_a, sqrt(avg(b.miss ^ 2)) AS rmse_b
FROM latest a JOIN latest b ON a.id = b.id AND a.run_name < b.run_name
GROUP BY ALL
