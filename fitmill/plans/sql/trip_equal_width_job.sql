WITH kept AS MATERIALIZED (FROM {{lines_by_name}} WHERE status = 'kept'),
examples AS (
  SELECT 0 AS tree_name, 5 AS max_depth, 16 AS num_bins, 400 AS min_samples, x, label FROM kept
  WHERE source = 'trip_lines' AND isfinite(label) AND len([v FOR v IN x IF isfinite(v)]) = 10),
nodes AS MATERIALIZED {{grown_nodes}},
walkers AS (SELECT file_name, line_no, id, x FROM kept WHERE source = 'unlabeled_trip_lines')
SELECT file_name, line_no, id, prediction AS y_pred FROM {{walks}} WHERE is_leaf
