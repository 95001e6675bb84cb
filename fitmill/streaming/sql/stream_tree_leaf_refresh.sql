SELECT tree_name, node_no, count(*) AS n_trips, avg(label) AS new_prediction,
  sqrt(avg((label - prediction) ^ 2)) AS old_rmse
FROM (
  SELECT DISTINCT tree_name, node_no, id, label, prediction FROM {{example_walks}} WHERE is_leaf)
GROUP BY tree_name, node_no
