WITH pairs AS (SELECT model_name AS grp, class, margin FROM {{card_margins}} WHERE labeled)
SELECT model_name, if(term = 'intercept', 'Intercept', term) AS metric, weight AS value
FROM {{model_terms}}
UNION ALL
SELECT model_name, unnest(['AUC', 'Accuracy', 'Precision', 'Recall']),
  unnest([auc, accuracy, weighted_precision, weighted_recall])
FROM (SELECT DISTINCT model_name FROM linear_weights) LEFT JOIN {{rates}} ON grp = model_name
