-- One row per feature of each complete transaction.
SELECT txn_id, labeled, unnest(range(1, 30)) AS place, unnest(x) AS v
FROM {{card_vectors}} WHERE complete
