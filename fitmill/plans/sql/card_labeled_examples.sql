SELECT txn_id, if(labeled, class, NULL)::DOUBLE AS label,
  len([v FOR v IN invalid IF v])::INT AS n_invalid, term AS first_invalid,
  complete AND labeled AS usable
FROM {{card_vectors}} LEFT JOIN {{card_terms}} ON place = list_position(invalid, true)
