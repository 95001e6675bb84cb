"""Fit one tree per group using equal-width bins, for any number of groups.

Nodes, histograms and splits stay in DataFrames and are never collected to the driver. Each level
takes two passes over the rows for all trees together, so the number of Spark jobs depends only on
the depth. Active nodes are identified by `slot`, an ID that is unique within a level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    isnotnull,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from fitmill.operators.frames import union_all
from fitmill.operators.joins import LookupTable
from fitmill.operators.trees.forest import with_feature_vector
from fitmill.operators.trees.growth import EQUAL_WIDTH_PARAMS, TreeLimits
from fitmill.operators.trees.histograms import (
    equal_width_bin_sql,
    compute_feature_ranges,
)
from fitmill.operators.trees.model import ROOT
from fitmill.operators.trees.splits import MIN_GAIN, TIE_TOLERANCE
from fitmill.workspace import cached


def _compute_node_stats(df: DataFrame, n_features: int) -> LookupTable:
    """Compute the node identifiers, row count, mean label and feature ranges for each slot."""
    node_keys = (first(name).alias(name) for name in ("tree", "node_no"))
    label_aggs = (count("*").alias("n_rows"), avg("label").alias("prediction"))
    return LookupTable.of(
        compute_feature_ranges(df, "slot", n_features, *node_keys, *label_aggs), "slot"
    )


def _aggregate_bins(df: DataFrame, nodes: LookupTable, num_bins: int) -> DataFrame:
    """Compute row count `n` and centred label sum `total` per slot, feature and bin.

    Each bin is identified by its upper `threshold`.
    """
    range_sql = "hi[feature] - start"
    return (
        nodes.attach_to(df.select("slot", "x", "label"))
        .selectExpr("*", "label - rint(prediction) AS offset")
        .selectExpr("slot", "offset", "lo", "hi", "posexplode(x) AS (feature, value)")
        .selectExpr(
            "*",
            "lo[feature] AS start",
            f"if({range_sql} < double('inf'), {range_sql}, 0) / {num_bins} AS step",
            *equal_width_bin_sql(num_bins),
            f"if(bin + 1 < {num_bins}, start + step * (bin + 1), hi[feature]) AS threshold",
        )
        .groupBy("slot", "feature", "threshold")
        .agg(count("*").alias("n"), F.sum("offset").alias("total"))
    )


def _find_best_splits(bin_stats: DataFrame, min_samples: int) -> DataFrame:
    """Select the best `feature` and `threshold` per splittable slot, and assign its child slots."""
    node_window = Window.partitionBy("slot")
    feature_window = Window.partitionBy("slot", "feature")
    cumulative_window = feature_window.orderBy("threshold")
    n_left = F.sum("n").over(cumulative_window)
    total_left = F.sum("total").over(cumulative_window)
    n_right = F.sum("n").over(feature_window) - n_left
    mean_right = try_divide(F.sum("total").over(feature_window) - total_left, n_right)
    gain = (
        n_left
        / (n_left + n_right)
        * n_right
        * F.pow(total_left / n_left - mean_right, 2)
    )
    return (
        bin_stats.repartition("slot")
        .withColumn("gain", when(least(n_left, n_right) >= min_samples, gain))
        .withColumn("highest", F.max("gain").over(node_window))
        .where(f"highest > {MIN_GAIN} AND gain >= highest * {1 - TIE_TOLERANCE}D")
        .withColumn(
            "place", row_number().over(node_window.orderBy("feature", "threshold"))
        )
        .where("place = 1")
        .selectExpr(
            "slot",
            "feature",
            "threshold",
            "2 * monotonically_increasing_id() left_slot",
        )
    )


def _route_to_children(df: DataFrame, splits: LookupTable) -> DataFrame:
    """Assign each row to a child node, dropping rows whose node was not split."""
    child_offset = "int(x[feature] > threshold)"
    return splits.attach_to(df).selectExpr(
        "tree",
        f"2 * node_no + {child_offset} AS node_no",
        f"left_slot + {child_offset} AS slot",
        "x",
        "label",
    )


def fit_tree_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    params: TreeLimits = EQUAL_WIDTH_PARAMS,
) -> DataFrame:
    """Fit one tree per non-null value of the integer column `group_col` and return the nodes.

    Each node has `node_no`, `n_rows` and `prediction`; internal nodes also have `feature` and
    `threshold`. Groups are never shuffled into a single task, regardless of size.
    """
    examples = with_feature_vector(df.where(isnotnull(group_col)), features)
    levels = []
    with cached(
        examples.select(col(group_col).cast("bigint").alias("tree"), "x", "label")
    ) as training:
        active_rows = training.selectExpr(
            "*", f"bigint({ROOT}) AS node_no", "tree AS slot"
        )
        for depth in range(params.max_depth + 1):
            nodes = _compute_node_stats(active_rows, len(features))
            can_split = lit(depth < params.max_depth) & (
                col("n_rows") >= 2 * params.min_samples
            )
            bin_stats = _aggregate_bins(
                active_rows, nodes.where(can_split), params.num_bins
            )
            splits = LookupTable.of(
                _find_best_splits(bin_stats, params.min_samples), "slot"
            )
            levels.append(nodes.rows.join(splits.rows, "slot", "left"))
            if not splits.n_bytes:
                break
            active_rows = _route_to_children(active_rows, splits)
    return union_all(levels).select(
        col("tree").alias(group_col),
        "node_no",
        "n_rows",
        "prediction",
        "feature",
        "threshold",
    )
