SELECT run_name, txn_id, time_s, amount, class, (margin > 0)::DOUBLE AS prediction,
  1 / (1 + exp(-margin)) AS fraud_probability
FROM fraud_scores JOIN card_transactions USING (txn_id) WHERE isfinite(margin)
QUALIFY row_number() OVER (PARTITION BY run_name, txn_id ORDER BY scored_at DESC, margin DESC) = 1
