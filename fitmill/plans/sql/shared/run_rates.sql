-- Confusion counts, rates and AUC of each run.
WITH pairs AS (SELECT *, run_name AS grp FROM {{score_pairs}})
SELECT *, grp AS run_name FROM {{rates}}
