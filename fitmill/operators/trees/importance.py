"""Tree feature importance based on split gain and permutation error.

Permutation error covers every pairing of a row with a feature value, without materializing the
cross join. A tree only compares values to its thresholds, so each value is binned by rounding up
to the next threshold. Rows are then aggregated by binned feature vector, and each group is scored
once per binned value, weighted by that value's relative frequency.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide

from fitmill.operators.frames import create_small_dataframe
from fitmill.operators.trees.forest import Forest, NodeLocation
from fitmill.operators.trees.model import ROOT
from fitmill.workspace import stage

_SQUARED_ERROR = "n * (variance + pow(mean - prediction, 2))"


def _aggregate_label_stats(
    examples: DataFrame, forest: Forest, n_features: int
) -> DataFrame:
    """Compute label `n`, `total`, `mean` and `variance` per root `slot` and binned `x`."""
    thresholds = defaultdict(lambda: [{math.inf} for _ in range(n_features)])
    for _, tree_no, node in forest.places:
        if node.split and not math.isnan(node.split.threshold):
            thresholds[tree_no][node.split.feature].add(node.split.threshold)

    def get_tree_thresholds(location: NodeLocation) -> list[list[float]] | None:
        return (
            [sorted(values) for values in thresholds[location.tree_no]]
            if location.node_no == ROOT
            else None
        )

    binned_features = expr(
        "zip_with(x, cuts, (value, own) -> filter(own, cut -> cut >= value)[0]) AS x"
    )
    moments = (
        "count(*) n",
        "sum(label) total",
        "avg(label) mean",
        "var_pop(label) variance",
    )
    return (
        forest.enter_all(examples)
        .withColumn("cuts", forest.at_slot(get_tree_thresholds, "array<array<double>>"))
        .groupBy("slot", binned_features)
        .agg(*map(expr, moments))
    )


def _compute_gain_shares(scored: DataFrame, forest: Forest) -> DataFrame:
    """Compute each split feature's share of its tree's total squared error reduction."""
    internal_nodes = (location for location in forest.places if location.node.split)
    split_rows = [
        (tree_no, node_no, node.split.feature)
        for node_no, tree_no, node in internal_nodes
    ]
    splits = create_small_dataframe(
        scored.sparkSession, split_rows, "tree_no int, parent bigint, feature int"
    )
    path = "transform(sequence(1, length(bin(node_no))), up -> shiftright(node_no, up - 1))"
    gain = "double(min(n)) * max(n) / sum(n) * pow(max(mean) - min(mean), 2) AS gain"
    share = try_divide("gain", F.sum("gain").over(Window.partitionBy("tree_no")))
    return (
        scored.selectExpr("tree_no", "n", "total", f"explode({path}) AS visited")
        .groupBy("tree_no", "visited")
        .agg(expr("sum(n) AS n"), expr("sum(total) / sum(n) AS mean"))
        .groupBy("tree_no", expr("visited div 2 AS parent"))
        .agg(expr(gain))
        .join(splits, ["tree_no", "parent"])
        .groupBy("tree_no", "feature")
        .agg(F.sum("gain").alias("gain"))
        .select("tree_no", "feature", share.alias("gain_share"))
    )


def _compute_permutation_rmse(label_stats: DataFrame, forest: Forest) -> DataFrame:
    """Compute `scrambled_rmse` per tree and feature, skipping features with only one binned value."""
    total_rows = F.sum("n").over(Window.partitionBy("slot", "feature"))
    # Small enough to broadcast: at most one row per threshold, plus one per tree and feature.
    value_frequencies = (
        label_stats.selectExpr("slot", "n", "posexplode(x) AS (feature, value)")
        .groupBy("slot", "feature", "value")
        .agg(F.sum("n").alias("n"))
        .select("slot", "feature", "value", (col("n") / total_rows).alias("share"))
        .where("share < 1")
    )
    permuted_features = expr("transform(x, (own, at) -> if(at = feature, value, own))")
    permuted = label_stats.join(broadcast(value_frequencies), "slot").withColumn(
        "x", permuted_features
    )
    rmse_sql = f"sqrt(sum(share * {_SQUARED_ERROR}) / sum(share * n)) AS scrambled_rmse"
    scored = forest.describe(forest.descend(permuted))
    return scored.groupBy("tree_no", "feature").agg(expr(rmse_sql))


def compute_feature_importance(
    examples: DataFrame, forest: Forest, n_features: int
) -> DataFrame:
    """Compute `gain_share`, `rmse` and `scrambled_rmse` per `tree_no` and `feature`.

    Trees that score no rows are omitted. `examples` must have finite `x` and `label` values, and
    the trees must use threshold splits only.
    """
    label_stats = stage(_aggregate_label_stats(examples, forest, n_features))
    scored = forest.describe(forest.descend(label_stats))
    join_keys = ["tree_no", "feature"]
    return (
        scored.groupBy("tree_no")
        .agg(expr(f"sqrt(sum({_SQUARED_ERROR}) / sum(n)) AS rmse"))
        .selectExpr("*", f"explode(sequence(0, {n_features - 1})) AS feature")
        .join(_compute_gain_shares(scored, forest), join_keys, "left")
        .join(_compute_permutation_rmse(label_stats, forest), join_keys, "left")
        .selectExpr(
            *join_keys,
            "gain_share",
            "rmse",
            "nvl(scrambled_rmse, rmse) AS scrambled_rmse",
        )
        .fillna(0, "gain_share")
    )
