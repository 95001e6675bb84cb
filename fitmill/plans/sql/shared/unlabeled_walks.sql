-- The leaves that unlabelled trips without a null feature reach in the stored trees.
WITH raw_trips AS (FROM unlabeled_trips), nodes AS (FROM tree_nodes),
walkers AS (SELECT id, sent_at, x FROM {{trip_features}} WHERE list_count(x) = 10)
SELECT tree_name, id, sent_at, node_no, prediction AS y_pred FROM {{walks}} WHERE is_leaf
