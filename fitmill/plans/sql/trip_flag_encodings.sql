SELECT store_and_fwd_flag, n_rows, flag_index::INT AS flag_index,
  (tidy_flag = 'Y')::DOUBLE AS is_yes,
  (tidy_flag NOT IN ('N', '0', 'FALSE', ''))::DOUBLE AS not_falsy
FROM {{flag_index}}
