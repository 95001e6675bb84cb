SELECT run_name, n_fraud, n_genuine, auc FROM {{run_rates}}
