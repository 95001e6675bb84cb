-- Each complete transaction scored by each stored model.
WITH vectors AS MATERIALIZED (FROM {{card_vectors}} WHERE complete)
FROM {{margins}}
