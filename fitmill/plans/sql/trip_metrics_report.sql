WITH measured AS (
  SELECT tree_name, avg((label - prediction) ^ 2) AS mse, avg(abs(label - prediction)) AS mae,
    if(min(label) = max(label), 'nan'::DOUBLE, 1 - mse / var_pop(label)) AS r2
  FROM {{example_walks}} WHERE is_leaf GROUP BY tree_name)
SELECT tree_name, unnest(['RMSE', 'MAE', 'R2']) AS metric, unnest([sqrt(mse), mae, r2]) AS value
FROM (SELECT DISTINCT tree_name FROM tree_nodes) LEFT JOIN measured USING (tree_name)
