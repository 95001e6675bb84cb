WITH weighted AS (
  SELECT *, if(class = 1, -margin, margin) AS miss,
    if(class = 1, sum(1 - class) OVER () / sum(class) OVER (), 1) AS row_weight
  FROM {{card_margins}} WHERE labeled QUALIFY sum(class) OVER () > 0)
SELECT model_name, term, avg(row_weight * (fraud_probability - class) * v) AS gradient,
  avg(row_weight * if(miss > 40, miss, ln(1 + exp(miss)))) AS loss
FROM (SELECT *, unnest(range(1, 31)) AS place, unnest(list_append(x, 1)) AS v FROM weighted)
JOIN {{card_terms}} USING (place)
GROUP BY model_name, term
