WITH nodes AS (FROM tree_nodes),
walkers AS (
  SELECT id, x FROM {{lines_by_name}} WHERE source = 'unlabeled_trip_lines' AND status = 'kept')
SELECT tree_name, id, prediction AS y_pred FROM {{walks}} WHERE is_leaf
