SELECT model_name, txn_id, margin, fraud_probability, prediction FROM {{card_margins}}
