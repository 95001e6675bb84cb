WITH examples AS (
  SELECT tree_name, 6 AS max_depth, tree_name[1] AS num_bins, tree_name[2] AS min_samples, x, label
  FROM (
    SELECT *, unnest([[8, 100], [8, 400], [16, 100], [16, 400], [32, 100], [32, 400]]) tree_name
    FROM {{trip_examples}})),
nodes AS MATERIALIZED {{grown_nodes}},
walkers AS (
  SELECT true AS is_training, x, label FROM {{trip_examples}}
  UNION ALL
  SELECT false, x, label FROM {{lines_by_name}}
  WHERE source = 'trip_lines' AND status = 'kept' AND isfinite(label)
    AND len([v FOR v IN x IF isfinite(v)]) = 10)
SELECT max_depth::INT AS max_depth, tree_name[1] AS num_bins, tree_name[2] AS min_samples,
  count(DISTINCT node_no)::INT AS n_leaves,
  sqrt(avg((label - prediction) ^ 2) FILTER (is_training)) AS train_rmse,
  sqrt(avg((label - prediction) ^ 2) FILTER (NOT is_training)) AS test_rmse,
  avg(abs(label - prediction)) FILTER (NOT is_training) AS test_mae
FROM (SELECT *, length(bin(node_no)) - 1 AS depth, unnest(range(1, 7)) AS max_depth FROM {{walks}})
WHERE depth = max_depth OR (is_leaf AND depth < max_depth)
GROUP BY max_depth, tree_name
