-- Every equal-width cut of every node of the table `routed`, scored by trying it on each row.
SELECT tree_name, node_no, feature, k, threshold,
  count(*) FILTER (v <= threshold) AS n_left,
  count(*) FILTER (v > threshold) AS n_right,
  sum(label * label) - (coalesce(sum(label) FILTER (v <= threshold) ^ 2 / n_left, 0)
                        + coalesce(sum(label) FILTER (v > threshold) ^ 2 / n_right, 0)) AS impurity,
  sum(label * label) - sum(label) ^ 2 / count(*) - impurity AS gain,
  least(n_left, n_right) >= min(min_samples) AS allowed
FROM (
  SELECT *, lo + ((hi - lo) / num_bins) * k AS threshold
  FROM (
    SELECT *, unnest(range(1, num_bins)) AS k
    FROM (
      SELECT *, min(v) OVER same_feature AS lo, max(v) OVER same_feature AS hi
      FROM (
        SELECT tree_name, node_no, num_bins, min_samples, label,
          unnest(range(10)) AS feature, unnest(x) AS v
        FROM routed)
      WINDOW same_feature AS (PARTITION BY tree_name, node_no, feature))
    WHERE lo < hi))
GROUP BY tree_name, node_no, feature, k, threshold
