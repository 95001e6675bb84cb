-- All thirty weights of each stored model; absent and non-finite ones are 0.
SELECT model_name, place, term, if(isfinite(weight), weight, 0) AS weight
FROM (SELECT DISTINCT model_name, unnest(range(1, 31)) AS place FROM linear_weights)
JOIN {{card_terms}} USING (place) LEFT JOIN linear_weights USING (model_name, term)
