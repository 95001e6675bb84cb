-- Every node of the table `nodes` that each row of the table `walkers` visits.
WITH RECURSIVE marked AS (
  SELECT tree_name, node_no, feature, threshold, prediction,
    NOT coalesce(feature BETWEEN 0 AND 9 AND threshold IS NOT NULL AND 2 = (
      SELECT count(*) FROM nodes child
      WHERE child.tree_name = node.tree_name AND child.node_no // 2 = node.node_no), false) is_leaf
  FROM nodes node),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS walker FROM walkers),
visits AS (
  SELECT walker, x, tree_name, node_no FROM numbered JOIN marked ON node_no = 1
  UNION ALL
  SELECT walker, x, tree_name,
    2 * node_no + if(x[feature + 1] <= threshold AND NOT isnan(threshold), 0, 1)
  FROM visits JOIN marked USING (tree_name, node_no) WHERE NOT is_leaf)
SELECT numbered.*, tree_name, node_no, is_leaf, prediction
FROM visits JOIN marked USING (tree_name, node_no) JOIN numbered USING (walker)
