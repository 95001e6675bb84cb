SELECT DISTINCT run_name, margin,
  (sum(class) OVER from_top)::BIGINT AS tp, (sum(1 - class) OVER from_top)::BIGINT AS fp,
  tp / nullif(sum(class) OVER (PARTITION BY run_name), 0) AS tpr,
  fp / nullif(sum(1 - class) OVER (PARTITION BY run_name), 0) AS fpr,
  tp / (tp + fp) AS fraud_precision
FROM {{score_pairs}} WINDOW from_top AS (PARTITION BY run_name ORDER BY margin DESC)
