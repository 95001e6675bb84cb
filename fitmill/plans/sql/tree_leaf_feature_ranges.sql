SELECT tree_name, node_no, feature::INT AS feature, min(v) AS lo, max(v) AS hi
FROM (SELECT *, unnest(range(10)) AS feature, unnest(x) AS v FROM {{example_walks}} WHERE is_leaf)
GROUP BY ALL
