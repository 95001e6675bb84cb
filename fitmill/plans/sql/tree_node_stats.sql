SELECT tree_name, node_no, count(label) AS n_rows, coalesce(sum(label), 0) AS label_sum,
  coalesce(sum(label * label), 0) AS label_square_sum, coalesce(avg(label), 0) AS mean_label,
  coalesce(var_pop(label) * n_rows, 0) AS sse
FROM tree_nodes LEFT JOIN {{example_walks}} USING (tree_name, node_no)
GROUP BY tree_name, node_no
