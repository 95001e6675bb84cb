SELECT model_name, floor(time_s / 86400)::BIGINT AS day_no,
  row_number() OVER (PARTITION BY model_name, day_no ORDER BY margin DESC, txn_id)::INT alert_rank,
  txn_id, margin, amount, class
FROM {{card_margins}} WHERE isfinite(time_s) QUALIFY alert_rank <= 100
