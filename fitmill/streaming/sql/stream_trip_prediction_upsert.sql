SELECT tree_name, id, sent_at, y_pred FROM {{unlabeled_walks}}
QUALIFY row_number() OVER (PARTITION BY tree_name, id ORDER BY sent_at DESC, y_pred DESC) = 1
