-- The walks of the trip examples through the stored trees.
WITH nodes AS (FROM tree_nodes), walkers AS (SELECT id, x, label FROM {{trip_examples}})
FROM {{walks}}
