SELECT run_name, count(*) AS n_pairs, pos_weight,
  avg(if(class = 1, pos_weight, 1) * if(miss > 40, miss, ln(1 + exp(miss)))) AS loss
FROM (
  SELECT *, if(class = 1, -margin, margin) AS miss,
    (SELECT count(*) FILTER (class = 0) / nullif(count(*) FILTER (class = 1), 0)
     FROM card_transactions) AS pos_weight
  FROM {{score_pairs}})
GROUP BY run_name, pos_weight
