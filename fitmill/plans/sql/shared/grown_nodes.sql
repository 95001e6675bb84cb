-- One equal-width tree for each tree_name of the table `examples`, which also has the limits.
WITH RECURSIVE routed AS (
  SELECT tree_name, max_depth, num_bins, min_samples, x, label, 1::BIGINT AS node_no, 0 AS depth,
    NULL::INT AS parent_feature, NULL::DOUBLE AS parent_threshold
  FROM examples
  UNION ALL
  SELECT tree_name, max_depth, num_bins, min_samples, x, label,
    2 * node_no + (x[feature + 1] > threshold)::INT, depth + 1, feature, threshold
  FROM routed JOIN {{best_cuts}} USING (tree_name, node_no) WHERE depth < max_depth),
summed AS (
  SELECT tree_name, node_no, depth, parent_feature, parent_threshold,
    count(*) AS n_rows, avg(label) AS prediction, var_pop(label) * count(*) AS sse
  FROM routed GROUP BY ALL)
SELECT node.tree_name, node.node_no, node.depth, node.n_rows, node.prediction, node.sse,
  child.parent_feature AS feature, child.parent_threshold AS threshold
FROM summed node
LEFT JOIN summed child ON child.tree_name = node.tree_name AND child.node_no = 2 * node.node_no
