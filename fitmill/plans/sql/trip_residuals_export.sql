SELECT run_name, id, label, estimate AS prediction, residual FROM {{estimate_pairs}} WHERE is_latest
