SELECT tree_name, id, sent_at, node_no, y_pred FROM {{unlabeled_walks}}
