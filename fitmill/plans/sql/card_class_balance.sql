SELECT count(*) AS n_rows, count(*) FILTER (class = 1) AS n_fraud,
  count(*) FILTER (class = 0) AS n_genuine,
  count(*) FILTER (class IS NULL OR class NOT IN (0, 1)) AS n_unlabeled,
  n_fraud / nullif(n_fraud + n_genuine, 0) AS fraud_share,
  n_genuine / nullif(n_fraud, 0) AS genuine_per_fraud
FROM card_transactions
