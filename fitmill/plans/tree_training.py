"""Train, tune and compare duration trees on the `trips` table."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from fitmill.functions.sqltext import constant
from fitmill.functions.text import flag_is_yes
from fitmill.layouts import CONTINUOUS_FEATURES, INDEXED_FEATURES, TREE_FEATURES
from fitmill.operators import trips
from fitmill.operators.duration_models import (
    DurationModel,
    fit_categorical,
    fit_continuous,
    fit_equal_width,
)
from fitmill.operators.frames import create_small_dataframe, repartition_small_input
from fitmill.operators.regression_metrics import regression_metrics
from fitmill.operators.sampling import Holdout, random_split
from fitmill.operators.trees import growth, histograms, splits
from fitmill.operators.trees.forest import predict, with_feature_vector
from fitmill.operators.trees.growth import (
    EQUAL_WIDTH_PARAMS,
    QUANTILE_PARAMS,
    TreeLimits,
)
from fitmill.operators.trees.model import (
    NODE_SCHEMA,
    ROOT,
    Tree,
    get_leaves_at_depth,
    tree_to_rows,
)
from fitmill.operators.trees.per_group import fit_tree_per_group
from fitmill.operators.trees.statistics import compute_errors_by_depth
from fitmill.sources.sinks import write_table
from fitmill.sources.tables import read_table
from fitmill.sources.trip_files import read_labeled
from fitmill.workspace import cached, resolve_output_folder, run_concurrently


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "trips"))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.build_tree_examples(_read_trips(spark, data_dir))


def _assemble_vectors(examples_df: DataFrame) -> DataFrame:
    return with_feature_vector(examples_df, TREE_FEATURES).select("x", "label")


def _build_nodes_df(spark: SparkSession, tree: Tree) -> DataFrame:
    return create_small_dataframe(spark, tree_to_rows(tree), NODE_SCHEMA)


def _build_named_nodes_df(spark: SparkSession, model: DurationModel) -> DataFrame:
    feature_names = constant(list(model.features), "string")
    return _build_nodes_df(spark, model.tree).withColumn(
        "feature", feature_names[col("feature")]
    )


def tree_fit_equal_width(
    spark: SparkSession, data_dir: str, limits: TreeLimits = EQUAL_WIDTH_PARAMS
) -> DataFrame:
    """Fit an equal-width tree on all completed trips and return its nodes with squared errors."""
    tree = fit_equal_width(_read_trips(spark, data_dir), limits).tree
    return _build_nodes_df(spark, tree).drop("left_categories")


def tree_fit_per_vendor(
    spark: SparkSession, data_dir: str, limits: TreeLimits = EQUAL_WIDTH_PARAMS
) -> DataFrame:
    """Fit one equal-width tree per vendor, regardless of its row count, and return the nodes."""
    # Group by a copy of `vendor_id`: the feature is a double and loses precision on 64-bit ids.
    trips_df = _read_trips(spark, data_dir).withColumn("fleet", col("vendor_id"))
    nodes_df = fit_tree_per_group(
        trips.build_tree_examples(trips_df), "fleet", TREE_FEATURES, limits
    )
    return nodes_df.withColumnRenamed("fleet", "vendor_id")


def tree_fit_categorical(
    spark: SparkSession, data_dir: str, limits: TreeLimits = QUANTILE_PARAMS
) -> DataFrame:
    """Fit a tree with the flag as an unordered categorical feature and return its nodes."""
    left_flags_expr = (
        "array_join(CAST(left_categories AS ARRAY<STRING>), ',') AS left_flags"
    )
    return _build_named_nodes_df(
        spark, fit_categorical(_read_trips(spark, data_dir), limits)
    ).selectExpr(
        "node_no", "feature", "threshold", left_flags_expr, "n_rows", "prediction"
    )


def tree_fit_continuous(
    spark: SparkSession, data_dir: str, limits: TreeLimits = QUANTILE_PARAMS
) -> DataFrame:
    """Fit a tree on eight numeric features, excluding distance, and return its nodes."""
    return _build_named_nodes_df(
        spark, fit_continuous(_read_trips(spark, data_dir), limits)
    ).select("node_no", "feature", "threshold", "n_rows", "prediction")


def tree_quantile_thresholds(
    spark: SparkSession, data_dir: str, num_bins: int = 32
) -> DataFrame:
    """Compute the quantile thresholds that divide each feature into near equal-frequency bins."""
    examples_df = _assemble_vectors(_load_examples(spark, data_dir))
    with cached(examples_df):
        thresholds_by_feature = histograms.compute_quantile_cuts(
            examples_df, range(len(TREE_FEATURES)), num_bins
        )
    rows = [
        (feature, k, thresholds[k])
        for feature, thresholds in thresholds_by_feature.items()
        for k in range(1, num_bins)
    ]
    return create_small_dataframe(spark, rows, "feature int, k int, threshold double")


def tree_split_candidates(
    spark: SparkSession, data_dir: str, limits: TreeLimits = EQUAL_WIDTH_PARAMS
) -> DataFrame:
    """Evaluate every equal-width split over all trips to show which features explain duration."""
    root_examples_df = _assemble_vectors(_load_examples(spark, data_dir)).withColumn(
        "node", lit(0)
    )
    histogram = histograms.build_equal_width_histogram(
        root_examples_df, len(TREE_FEATURES), [limits.num_bins]
    )
    schema = "feature int, k int, threshold double, n_left bigint, n_right bigint, impurity double"
    candidates_df = create_small_dataframe(
        spark, splits.iter_candidate_splits(histogram, 0), schema
    )
    return candidates_df.withColumn(
        "allowed", least("n_left", "n_right") >= limits.min_samples
    )


def tree_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = range(1, 7),
    bin_counts: Sequence[int] = (8, 16, 32),
    leaf_sizes: Sequence[int] = (100, 400),
) -> DataFrame:
    """Grid search the hyperparameters: train on the trips table, test on the labelled files.

    Only the deepest trees are fitted, in shared passes. Truncating them gives the shallower ones.
    """
    param_grid = [
        TreeLimits(max(depths), *other_params)
        for other_params in product(bin_counts, leaf_sizes)
    ]
    trees, test_df = run_concurrently(
        spark,
        lambda: growth.fit_equal_width_trees(
            _load_examples(spark, data_dir), TREE_FEATURES, param_grid
        ),
        lambda: read_labeled(read_table(spark, data_dir, "trip_lines")).rows,
    )
    rows = []
    for tree_no, (limits, tree) in enumerate(zip(param_grid, trees)):
        for depth in depths if tree else ():
            leaves = get_leaves_at_depth(tree, depth)
            rmse = math.sqrt(math.fsum(leaf.sse for leaf in leaves) / tree[ROOT].n_rows)
            rows.append(
                (tree_no, depth, limits.num_bins, limits.min_samples, len(leaves), rmse)
            )
    train_metrics_df = create_small_dataframe(
        spark,
        rows,
        "tree_no int, max_depth int, num_bins int, min_samples int, "
        "n_leaves int, train_rmse double",
    )
    errors_df = compute_errors_by_depth(
        _assemble_vectors(trips.filter_trainable(test_df, TREE_FEATURES)), trees, depths
    )
    test_metrics_df = errors_df.selectExpr(
        "tree_no", "max_depth", "rmse AS test_rmse", "mae AS test_mae"
    )
    return train_metrics_df.join(
        test_metrics_df, ["tree_no", "max_depth"], "left"
    ).drop("tree_no")


def trip_variant_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Fit the three tree variants on the same train/test split and score every trip with each.

    Predictions are written to `scored`, and each variant's holdout metrics to `variant_metrics`.
    """
    # Two variants use the column name `flag` for different encodings, so one is renamed here.
    features_by_variant = {
        "categorical": INDEXED_FEATURES,
        "continuous": [name.replace("flag", "is_yes") for name in CONTINUOUS_FEATURES],
        "equal_width": TREE_FEATURES,
    }
    indexed_df = trips.with_indexed_features(_read_trips(spark, data_dir))
    examples_df = trips.build_tree_examples(indexed_df).withColumn(
        "is_yes", flag_is_yes(trips.FLAG_COLUMN)
    )
    all_features = sorted(set().union(*features_by_variant.values()))
    with cached(
        random_split(examples_df.select("id", "label", *all_features), ["id"], holdout)
    ) as split_df:
        train_df = split_df.where("NOT held_out")
        trees = run_concurrently(
            spark,
            lambda: growth.fit_quantile_tree(
                train_df, features_by_variant["categorical"], ["flag_index"]
            ),
            lambda: growth.fit_quantile_tree(
                train_df, features_by_variant["continuous"]
            ),
            lambda: growth.fit_equal_width_tree(
                train_df, features_by_variant["equal_width"]
            ),
        )
        scored_df = split_df
        for (variant, features), tree in zip(features_by_variant.items(), trees):
            scored_df = predict(scored_df, features, tree, f"pred_{variant}")
        folder = resolve_output_folder(spark, output_dir)
        scored_df = write_table(scored_df.drop(*all_features), f"{folder}/scored")
    prediction_columns = [
        col(f"pred_{variant}").alias(variant) for variant in features_by_variant
    ]
    holdout_df = scored_df.where("held_out").unpivot(
        "label", prediction_columns, "variant", "prediction"
    )
    metrics_df = regression_metrics(holdout_df, ["variant"]).select(
        "variant", "rmse", "mae", "r2"
    )
    write_table(metrics_df, f"{folder}/variant_metrics")
    return scored_df
