-- Each row of the table `vectors` scored by each stored model.
SELECT * EXCLUDE (model), model.model_name,
  model.w[30] + list_dot_product(model.w[1:29], x) AS margin,
  1 / (1 + exp(-margin)) AS fraud_probability, (margin > 0)::DOUBLE AS prediction
FROM (
  SELECT *, unnest((
    SELECT list(models) FROM (
      SELECT model_name, list(weight ORDER BY place) AS w FROM {{model_terms}} GROUP BY ALL) models
  )) AS model
  FROM vectors)
