WITH examples AS (
  SELECT vendor_id AS tree_name, 5 AS max_depth, 16 AS num_bins, 400 AS min_samples, x, label
  FROM {{trip_examples}})
SELECT tree_name AS vendor_id, node_no, n_rows, prediction, feature, threshold FROM {{grown_nodes}}
