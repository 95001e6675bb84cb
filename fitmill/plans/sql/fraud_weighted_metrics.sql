SELECT run_name, n_pairs, accuracy, weighted_precision, weighted_recall FROM {{run_rates}}
