-- Confusion counts, rates and AUC for each `grp` of the table `pairs`.
SELECT grp, count(*) AS n_pairs,
  count(*) FILTER (class = 1 AND margin > 0) AS tp,
  count(*) FILTER (class = 0 AND margin > 0) AS fp,
  count(*) FILTER (class = 1 AND margin <= 0) AS fn,
  count(*) FILTER (class = 0 AND margin <= 0) AS tn,
  tp + fn AS n_fraud, fp + tn AS n_genuine, (tp + tn) / n_pairs AS accuracy,
  tp / greatest(tp + fp, 1) AS fraud_precision, tp / greatest(n_fraud, 1) AS fraud_recall,
  2 * tp / greatest(2 * tp + fp + fn, 1) AS fraud_f1,
  (n_fraud * fraud_precision + n_genuine * tn / greatest(tn + fn, 1)) / n_pairs weighted_precision,
  (n_fraud * fraud_recall + n_genuine * tn / greatest(n_genuine, 1)) / n_pairs weighted_recall,
  (sum(mid_rank) FILTER (class = 1) - n_fraud * (n_fraud + 1) / 2)
    / nullif(n_fraud * n_genuine, 0) AS auc
FROM (
  SELECT *, rank() OVER (PARTITION BY grp ORDER BY margin)
            + (count(*) OVER (PARTITION BY grp, margin) - 1) / 2 AS mid_rank
  FROM pairs)
GROUP BY grp
