WITH routed AS (
  SELECT 0 AS tree_name, 1 AS node_no, 16 AS num_bins, 400 AS min_samples, x, label
  FROM {{trip_examples}})
SELECT feature::INT AS feature, k::INT AS k, threshold, n_left, n_right, impurity, allowed
FROM {{cuts}}
