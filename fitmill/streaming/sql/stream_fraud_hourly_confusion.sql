WITH pairs AS (
  SELECT *, {run: run_name, since: date_trunc('hour', scored_at)} AS grp FROM {{score_pairs}})
SELECT grp.run AS run_name, grp.since AS hour_start, tp, fp, fn, tn, fraud_precision, fraud_recall
FROM {{rates}}
