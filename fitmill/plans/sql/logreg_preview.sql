SELECT model_name, txn_id, fraud_probability, prediction FROM {{card_margins}} WHERE class IS NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY txn_id) <= 5
