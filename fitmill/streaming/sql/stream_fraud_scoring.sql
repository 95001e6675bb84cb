SELECT model_name, txn_id, time_s, amount, fraud_probability FROM {{card_margins}} WHERE margin > 0
