WITH feature_values AS (
  SELECT time_s, labeled, unnest(range(1, 30)) AS place, unnest(x) AS v
  FROM {{card_vectors}} WHERE complete
), deciles AS (
  SELECT place, [ascending[(len(ascending) * k + 9) // 10] FOR k IN range(1, 10)] AS cuts
  FROM (SELECT place, list(v ORDER BY v) AS ascending FROM feature_values WHERE labeled GROUP BY 1)
), marks AS (
  SELECT time_s, labeled, place, len([cut FOR cut IN cuts IF cut < v]) AS own_bin,
    unnest(range(10)) AS bin_no
  FROM feature_values JOIN deciles USING (place)
), expected AS (
  SELECT place, bin_no, greatest(avg((own_bin = bin_no)::INT), 1e-4) AS q
  FROM marks WHERE labeled GROUP BY ALL
), seen AS (
  SELECT floor(time_s / 86400)::BIGINT AS day_no, place, bin_no, count(*) AS n_rows,
    greatest(avg((own_bin = bin_no)::INT), 1e-4) AS p
  FROM marks WHERE isfinite(time_s) GROUP BY ALL
)
SELECT day_no, if(place = 29, 'amount', 'v' || place) AS feature, n_rows,
  sum((p - q) * ln(p / q)) AS psi, psi >= 0.25 AS drifted
FROM seen JOIN expected USING (place, bin_no) GROUP BY day_no, place, n_rows
