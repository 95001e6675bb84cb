-- Each finite score of a labelled transaction.
SELECT fraud_scores.*, class, margin > 0 AS flagged
FROM fraud_scores JOIN card_transactions USING (txn_id)
WHERE isfinite(margin) AND class IN (0, 1)
