-- The best allowed cut of each node of the table `routed`, if it lowers the error.
FROM {{cuts}} WHERE allowed AND gain > 1e-9
QUALIFY row_number() OVER (PARTITION BY tree_name, node_no ORDER BY impurity, feature, k) = 1
