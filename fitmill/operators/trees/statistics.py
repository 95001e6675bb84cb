"""Compute per-node and per-depth tree statistics with a single traversal per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from fitmill.operators.trees.forest import Forest, NodeLocation
from fitmill.operators.trees.model import Tree, get_ancestor_at_depth


def compute_node_statistics(examples: DataFrame, forest: Forest) -> DataFrame:
    """Compute the row count, label sums, `mean_label` and `sse` per visited (tree_no, node_no).

    Rows are aggregated per leaf only, and the leaves are then rolled up to their ancestors. A
    node's squared error is the sum of its within-leaf and between-leaf errors, which avoids the
    catastrophic cancellation of subtracting sums of squares.
    """
    leaf_stats = (
        forest.walk(examples)
        .groupBy("slot")
        .agg(
            expr("count(*) AS n_rows"),
            expr("sum(label) AS label_sum"),
            expr("sum(label * label) AS label_square_sum"),
            expr("var_pop(label) AS variance"),
        )
    )
    path = expr(
        "transform(sequence(1, length(bin(node_no))), up -> shiftright(node_no, up - 1))"
    )
    node_window = "OVER (PARTITION BY tree_no, node_no)"
    return (
        forest.describe(leaf_stats)
        .withColumn("node_no", explode(path))
        .selectExpr(
            "*",
            f"sum(label_sum) {node_window} / sum(n_rows) {node_window} AS mean_label",
        )
        .groupBy("tree_no", "node_no", "mean_label")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(label_sum) AS label_sum"),
            expr("sum(label_square_sum) AS label_square_sum"),
            expr(
                "sum(n_rows * (variance + pow(label_sum / n_rows - mean_label, 2))) AS sse"
            ),
        )
    )


def compute_errors_by_depth(
    examples: DataFrame, trees: Sequence[Tree], depths: Sequence[int]
) -> DataFrame:
    """Compute `rmse` and `mae` per `tree_no` and `max_depth`, truncating the tree at that depth."""

    def get_predictions_by_depth(location: NodeLocation) -> list[float]:
        tree = trees[location.tree_no]
        return [
            tree[get_ancestor_at_depth(location.node_no, depth)].prediction
            for depth in depths
        ]

    errors_sql = ", ".join(
        f"""struct({depth} AS max_depth,
                   sqrt(avg((label - predictions[{i}]) * (label - predictions[{i}]))) AS rmse,
                   avg(abs(label - predictions[{i}])) AS mae)"""
        for i, depth in enumerate(depths)
    )
    forest = Forest(trees)
    return (
        forest.walk(examples)
        .withColumn(
            "predictions", forest.at_slot(get_predictions_by_depth, "array<double>")
        )
        .groupBy("tree_no")
        .agg(expr(f"array({errors_sql}) AS errors"))
        .selectExpr("tree_no", "inline(errors)")
    )
