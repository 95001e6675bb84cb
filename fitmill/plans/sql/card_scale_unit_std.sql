WITH scaled AS (
  SELECT *, coalesce(v / nullif(stddev_samp(v) OVER (PARTITION BY place), 0), 0) AS z
  FROM {{card_values}})
SELECT txn_id,
  x[1] AS v1, x[2] AS v2, x[3] AS v3, x[4] AS v4, x[5] AS v5, x[6] AS v6, x[7] AS v7,
  x[8] AS v8, x[9] AS v9, x[10] AS v10, x[11] AS v11, x[12] AS v12, x[13] AS v13,
  x[14] AS v14, x[15] AS v15, x[16] AS v16, x[17] AS v17, x[18] AS v18, x[19] AS v19,
  x[20] AS v20, x[21] AS v21, x[22] AS v22, x[23] AS v23, x[24] AS v24, x[25] AS v25,
  x[26] AS v26, x[27] AS v27, x[28] AS v28, x[29] AS amount
FROM (SELECT txn_id, list(z ORDER BY place) AS x FROM scaled GROUP BY txn_id)
