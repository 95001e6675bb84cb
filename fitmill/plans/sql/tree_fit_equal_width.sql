WITH examples AS (
  SELECT 0 AS tree_name, 5 AS max_depth, 16 AS num_bins, 400 AS min_samples, x, label
  FROM {{trip_examples}})
SELECT node_no, depth, n_rows, prediction, sse, feature, threshold FROM {{grown_nodes}}
