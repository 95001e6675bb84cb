WITH routed AS (SELECT *, 16 AS num_bins, 400 AS min_samples FROM {{example_walks}} WHERE is_leaf)
SELECT tree_name, node_no, feature::INT AS feature, threshold, n_left, n_right, gain
FROM {{best_cuts}}
