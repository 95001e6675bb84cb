SELECT run_name, count(*) AS n_pairs, sqrt(avg(residual ^ 2)) AS rmse, avg(abs(residual)) AS mae,
  if(min(label) = max(label), 'nan'::DOUBLE, 1 - avg(residual ^ 2) / var_pop(label)) AS r2
FROM {{estimate_pairs}} GROUP BY run_name
