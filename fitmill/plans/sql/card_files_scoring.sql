WITH vectors AS MATERIALIZED (
  SELECT file_name, numbers[2:30] AS x, numbers[31] AS class FROM {{card_file_rows}}
  WHERE len([v FOR v IN x IF isfinite(v)]) = 29),
files AS (SELECT file_name, NOT bool_or(is_bad) AS accepted FROM {{card_split_lines}} GROUP BY ALL)
SELECT model_name, file_name, accepted, count(margin) AS n_scored,
  count(*) FILTER (margin > 0) AS n_flagged,
  count(*) FILTER (margin > 0 AND class = 1) AS n_flagged_fraud,
  coalesce(sum(x[29]) FILTER (margin > 0), 0) AS flagged_amount
FROM (
  SELECT *, unnest((SELECT list(DISTINCT model_name) FROM linear_weights)) AS model_name FROM files)
LEFT JOIN {{margins}} USING (model_name, file_name)
GROUP BY model_name, file_name, accepted
