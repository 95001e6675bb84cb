WITH pairs AS (
  SELECT {run: run_name, pct: pct} AS grp, class, 1 / (1 + exp(-margin)) - pct / 100 AS margin
  FROM (SELECT *, unnest(range(1, 100)) AS pct FROM {{score_pairs}}))
SELECT grp.run AS run_name, grp.pct::INT AS threshold_pct, tp, fp, fn,
  fraud_precision, fraud_recall, fraud_f1,
  row_number() OVER (PARTITION BY grp.run ORDER BY fraud_f1 DESC, grp.pct) = 1 AS is_best
FROM {{rates}}
