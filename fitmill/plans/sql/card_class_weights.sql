SELECT txn_id, class, if(class = 1, n, p) / (p + n) AS balanced_weight,
  if(class = 1, n / p, 1) AS positive_weight
FROM (
  SELECT *, sum(class) OVER () AS p, sum(1 - class) OVER () AS n
  FROM card_transactions WHERE class IN (0, 1))
