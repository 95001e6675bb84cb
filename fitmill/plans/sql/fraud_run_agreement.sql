WITH latest AS (
  SELECT *, flagged = (class = 1) AS is_right FROM {{score_pairs}}
  QUALIFY row_number() OVER (
    PARTITION BY run_name, txn_id ORDER BY scored_at DESC, margin DESC) = 1)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_shared,
  count(*) FILTER (a.is_right AND b.is_right) AS both_right,
  count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
  count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
  count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
  count(*) FILTER (a.flagged AND b.flagged) AS both_flag
FROM latest a JOIN latest b ON a.txn_id = b.txn_id AND a.run_name < b.run_name
GROUP BY ALL
