"""Score trips with the duration trees in `tree_nodes` and evaluate the trees on completed trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitmill.functions.sqltext import constant
from fitmill.layouts import TREE_FEATURES
from fitmill.operators import trips
from fitmill.operators.frames import create_small_dataframe, repartition_small_input
from fitmill.operators.regression_metrics import regression_metrics
from fitmill.operators.trees.forest import with_feature_vector
from fitmill.operators.trees.growth import (
    EQUAL_WIDTH_PARAMS,
    TreeLimits,
    make_equal_width_split_finder,
    find_leaf_splits,
)
from fitmill.operators.trees.histograms import compute_feature_ranges
from fitmill.operators.trees.importance import compute_feature_importance
from fitmill.operators.trees.statistics import compute_node_statistics
from fitmill.plans.reports import REGRESSION_REPORT_FIELDS, get_report_values
from fitmill.sources.models import load_trees
from fitmill.sources.sinks import publish_predictions, write_reports
from fitmill.sources.tables import read_table
from fitmill.sources.trip_files import read_unlabeled
from fitmill.workspace import resolve_output_folder


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    trips_df = repartition_small_input(read_table(spark, data_dir, "trips"))
    return with_feature_vector(
        trips.build_tree_examples(trips_df), TREE_FEATURES
    ).select("x", "label")


def tree_score_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's leaf and predicted duration for every version of every unlabelled trip."""
    scorable_df = trips.filter_scorable(read_table(spark, data_dir, "unlabeled_trips"))
    scored_df = load_trees(spark, data_dir).walk(
        with_feature_vector(scorable_df, TREE_FEATURES)
    )
    return scored_df.selectExpr(
        "tree_name", "id", "sent_at", "node_no", "prediction AS y_pred"
    )


def tree_node_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration statistics per stored node, with zeros for nodes no trip reaches."""
    forest = load_trees(spark, data_dir)
    node_stats_df = compute_node_statistics(
        _load_examples(spark, data_dir), forest
    ).withColumn("tree_name", constant(forest.names, "string")[col("tree_no")])
    join_keys = ["tree_name", "node_no"]
    return (
        read_table(spark, data_dir, "tree_nodes")
        .join(node_stats_df, join_keys, "left")
        .select(
            *join_keys, "n_rows", "label_sum", "label_square_sum", "mean_label", "sse"
        )
        .fillna(0)
    )


def tree_leaf_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each feature over the trips in each leaf."""
    forest = load_trees(spark, data_dir)
    ranges_df = compute_feature_ranges(
        forest.walk(_load_examples(spark, data_dir)), "slot", len(TREE_FEATURES)
    )
    return (
        forest.describe(ranges_df)
        .selectExpr(
            "tree_name", "node_no", "posexplode(arrays_zip(lo, hi)) AS (feature, ends)"
        )
        .select("tree_name", "node_no", "feature", "ends.*")
    )


def tree_best_leaf_splits(
    spark: SparkSession, data_dir: str, limits: TreeLimits = EQUAL_WIDTH_PARAMS
) -> DataFrame:
    """Find the best equal-width split for each leaf where a split reduces error, at any depth."""
    forest = load_trees(spark, data_dir)
    tree_examples_df = forest.enter_all(_load_examples(spark, data_dir))
    leaves = [node_ref for node_ref in forest.places if not node_ref.node.split]
    split_finder = make_equal_width_split_finder(
        len(TREE_FEATURES), [limits] * len(forest.names)
    )
    rows = []
    for leaf, (split, left, right, gain) in find_leaf_splits(
        tree_examples_df, forest, leaves, split_finder
    ):
        leaf_key = (forest.names[leaf.tree_no], leaf.node_no)
        rows.append(
            (*leaf_key, split.feature, split.threshold, left.n_rows, right.n_rows, gain)
        )
    return create_small_dataframe(
        spark,
        rows,
        "tree_name string, node_no bigint, feature int, threshold double, "
        "n_left bigint, n_right bigint, gain double",
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain and permutation feature importance for each stored tree on all completed trips.

    `gain_share` is the fraction of the tree's gain that comes from splits on the feature.
    `scrambled_rmse` is the expected error if each trip took that feature from another random trip.
    """
    forest = load_trees(spark, data_dir)
    n_features = len(TREE_FEATURES)
    tree_feature_keys = [
        (*tree, feature)
        for tree in enumerate(forest.names)
        for feature in range(n_features)
    ]
    importance_df = compute_feature_importance(
        _load_examples(spark, data_dir), forest, n_features
    )
    return (
        create_small_dataframe(
            spark, tree_feature_keys, "tree_no int, tree_name string, feature int"
        )
        .join(importance_df, ["tree_no", "feature"], "left")
        .select("tree_name", "feature", "gain_share", "rmse", "scrambled_rmse")
        .fillna(0, "gain_share")
    )


def trip_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each tree's RMSE, R2 and MAE on all completed trips, and write them to `reports`."""
    forest = load_trees(spark, data_dir)
    metrics_rows = regression_metrics(
        forest.walk(_load_examples(spark, data_dir)), ["tree_no"]
    ).collect()
    metrics_by_tree = {forest.names[row.tree_no]: row for row in metrics_rows}
    reports = {
        name: get_report_values(metrics_by_tree.get(name), REGRESSION_REPORT_FIELDS)
        for name in forest.names
    }
    write_reports(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/reports",
        "tree_name",
        reports,
    )
    rows = [
        (name, *entry) for name, report in reports.items() for entry in report.items()
    ]
    return create_small_dataframe(
        spark, rows, "tree_name string, metric string, value double"
    )


def trip_prediction_text_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Publish each tree's predictions for the unlabelled files and return the exported contents.

    Each tree gets a subfolder of `output_dir`. Nothing is written if `output_dir` already exists.
    """
    lines_df = read_table(spark, data_dir, "unlabeled_trip_lines")
    forest = load_trees(spark, data_dir)
    scored_df = forest.walk(
        with_feature_vector(read_unlabeled(lines_df).rows, TREE_FEATURES)
    )
    return publish_predictions(
        scored_df.withColumnRenamed("prediction", "y_pred"),
        output_dir or f"{resolve_output_folder(spark, None)}/predictions",
        create_small_dataframe(spark, zip(forest.names), "tree_name string"),
        single_file,
    )
