SELECT run_name, tp, fp, fn, tn, fraud_precision, fraud_recall, fraud_f1 FROM {{run_rates}}
