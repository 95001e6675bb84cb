"""Three end-to-end duration jobs: load, derive features, fit a tree, score, evaluate and export.

Each `run_*` function takes the loaded input and writes to a `JobOutput`. The model is saved with
its features and flag encoding, ready for `saved_models.score_with_saved_models`. With
`single_file=False`, the export is written in parallel as multiple part files.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fitmill.errors import naming_unreadable_files
from fitmill.layouts import CONTINUOUS_FEATURES, INDEXED_FEATURES, TREE_FEATURES
from fitmill.operators.duration_models import DurationModel
from fitmill.operators.frames import create_small_dataframe, repartition_small_input
from fitmill.operators.regression_metrics import regression_metrics, with_residual
from fitmill.operators.sampling import Holdout, random_split
from fitmill.operators.trees.forest import predict
from fitmill.operators.trees.growth import (
    EQUAL_WIDTH_PARAMS,
    QUANTILE_PARAMS,
    TreeLimits,
    fit_equal_width_tree,
    fit_quantile_tree,
)
from fitmill.operators.trees.model import Tree
from fitmill.operators.trips import index_flags, filter_trainable, with_indexed_features
from fitmill.plans.reports import (
    REGRESSION_REPORT_FIELDS,
    JobOutput,
    JobResult,
    count_rows,
    get_report_values,
)
from fitmill.sources import trip_files
from fitmill.sources.files import load
from fitmill.sources.lines import LINE_KEY
from fitmill.sources.models import build_nodes_table
from fitmill.sources.sinks import publish_predictions, require_path_absent, write_csv
from fitmill.sources.tables import read_table
from fitmill.workspace import cached, run_concurrently


def _score_and_save(
    split_df: DataFrame, features: Sequence[str], tree: Tree, output: JobOutput
) -> DataFrame:
    return output.keep(
        "scored", with_residual(predict(split_df, features, tree)).drop(*features)
    )


def _evaluate_and_export(
    model_name: str,
    model: DurationModel,
    scored_df: DataFrame,
    compute_counts: Callable[[], Mapping[str, int]],
    output: JobOutput,
    single_file: bool,
) -> JobResult:
    """Concurrently evaluate and export the holdout set, report row counts and save the model."""
    holdout_df = scored_df.where("held_out").select(
        "id", "label", "prediction", "residual"
    )
    metrics_row, counts, *_ = run_concurrently(
        output.spark,
        lambda: regression_metrics(holdout_df).first(),
        lambda: output.report_counts(compute_counts()),
        lambda: write_csv(holdout_df, output.predictions_path, single_file=single_file),
        lambda: output.keep(
            "model", build_nodes_table(output.spark, model_name, model)
        ),
    )
    metrics = output.report_metrics(
        get_report_values(metrics_row, REGRESSION_REPORT_FIELDS)
    )
    return JobResult(scored_df, model, metrics_row, metrics, counts, output)


@naming_unreadable_files()
def run_indexed_job(
    trips: DataFrame,
    output_dir: str | None = None,
    holdout: Holdout = Holdout(),
    limits: TreeLimits = QUANTILE_PARAMS,
    single_file: bool = True,
) -> JobResult:
    """Fit on nine features, including distance and a categorical flag. Trips are held out by id."""
    flag_index_df = index_flags(trips)
    examples_df = with_indexed_features(repartition_small_input(trips), flag_index_df)
    trainable_df = filter_trainable(examples_df, INDEXED_FEATURES)
    split_df = random_split(
        trainable_df.select("id", *INDEXED_FEATURES, "label"), ["id"], holdout
    )
    with cached(split_df):
        train_df = split_df.where("NOT held_out")
        tree = fit_quantile_tree(train_df, INDEXED_FEATURES, ["flag_index"], limits)
        output = JobOutput(trips.sparkSession, output_dir)
        scored_df = _score_and_save(split_df, INDEXED_FEATURES, tree, output)

    def compute_counts() -> dict[str, int]:
        return count_rows(scored_df, trips.count())

    model = DurationModel.indexed(tree, flag_index_df)
    return _evaluate_and_export(
        "indexed", model, scored_df, compute_counts, output, single_file
    )


@naming_unreadable_files()
def run_positional_job(
    lines_df: DataFrame,
    output_dir: str | None = None,
    holdout: Holdout = Holdout(),
    limits: TreeLimits = QUANTILE_PARAMS,
    single_file: bool = True,
) -> JobResult:
    """Read trip files by position, skipping malformed lines, and fit on eight numeric features."""
    scan = trip_files.read_by_position(lines_df)
    with cached(scan.parsed):
        split_df = random_split(
            filter_trainable(scan.rows, CONTINUOUS_FEATURES), LINE_KEY, holdout
        )
        tree = fit_quantile_tree(
            split_df.where("NOT held_out"), CONTINUOUS_FEATURES, limits=limits
        )
        output = JobOutput(lines_df.sparkSession, output_dir)
        scored_df = _score_and_save(split_df, CONTINUOUS_FEATURES, tree, output)
        n_valid, n_malformed = scan.count_lines()

    def compute_counts() -> dict[str, int]:
        return {"Malformed lines": n_malformed, **count_rows(scored_df, n_valid)}

    model = DurationModel(tree, CONTINUOUS_FEATURES)
    return _evaluate_and_export(
        "positional", model, scored_df, compute_counts, output, single_file
    )


@naming_unreadable_files()
def run_equal_width_job(
    train_lines_df: DataFrame,
    test_lines_df: DataFrame,
    output_dir: str | None = None,
    limits: TreeLimits = EQUAL_WIDTH_PARAMS,
    fail_fast: bool = False,
    single_file: bool = True,
) -> JobResult:
    """Fit an equal-width tree on all labelled files and score the trips in the unlabelled files.

    Files are read by column name. Files with missing columns are recorded in the `refused_files`
    table, or fail the job with `fail_fast`. Published predictions are never overwritten: if
    `output_dir` exists, the job fails before doing any work.
    """
    spark = train_lines_df.sparkSession
    if output_dir:
        require_path_absent(spark, output_dir)
    train_scan, test_scan = run_concurrently(
        spark,
        lambda: trip_files.read_labeled(train_lines_df, fail_fast),
        lambda: trip_files.read_unlabeled(test_lines_df, fail_fast),
    )
    with cached(train_scan.parsed), cached(test_scan.parsed):
        train_df = filter_trainable(train_scan.rows, TREE_FEATURES)
        tree = fit_equal_width_tree(train_df, TREE_FEATURES, limits)
        output = JobOutput(spark, output_dir)
        predictions_df = predict(test_scan.rows, TREE_FEATURES, tree, "y_pred").drop(
            *TREE_FEATURES
        )
        scored_df, metrics_row, *line_counts = run_concurrently(
            spark,
            lambda: output.keep("scored", predictions_df),
            regression_metrics(predict(train_df, TREE_FEATURES, tree)).first,
            train_scan.count_lines,
            test_scan.count_lines,
        )
    counts = {
        f"{split_name} rows {status}": count
        for split_name, status_counts in zip(("Train", "Test"), line_counts)
        for status, count in zip(("kept", "dropped"), status_counts)
    }
    metrics = {
        f"Train {name}": f"{metrics_row[name.lower()]:.6f}"
        for name in ("RMSE", "MAE", "R2")
    }
    model = DurationModel(tree, TREE_FEATURES)
    run_concurrently(
        spark,
        lambda: publish_predictions(
            scored_df, output.predictions_path, single_file=single_file
        ),
        lambda: output.report_metrics(metrics),
        lambda: output.report_counts(counts),
        lambda: output.keep("model", build_nodes_table(spark, "equal_width", model)),
        lambda: output.keep(
            "refused_files", train_scan.refused.unionByName(test_scan.refused)
        ),
    )
    return JobResult(scored_df, model, metrics_row, metrics, counts, output)


def trip_indexed_job(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Call `run_indexed_job` on a table folder or CSV path and return all usable trips, scored."""
    return run_indexed_job(load(spark, source, "trips"), **options).predictions


def trip_positional_job(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Call `run_positional_job` on a table folder or CSV path; return all usable lines, scored."""
    return run_positional_job(load(spark, source, "trip_lines"), **options).predictions


def trip_equal_width_job(
    spark: SparkSession, source: str, test_source: str | None = None, **options: Any
) -> DataFrame:
    """Call `run_equal_width_job` on a table folder, or on training and test CSV paths."""
    train_lines_df = load(spark, source, "trip_lines")
    test_lines_df = load(spark, test_source or source, "unlabeled_trip_lines")
    return run_equal_width_job(train_lines_df, test_lines_df, **options).predictions


def trip_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three duration jobs and return their regression metrics in one table.

    The equal-width job has no holdout set, so it is evaluated on its training rows. Its test input
    is empty.
    """
    trips, lines_df = (
        read_table(spark, data_dir, table) for table in ("trips", "trip_lines")
    )
    indexed_result, positional_result, equal_width_result = run_concurrently(
        spark,
        lambda: run_indexed_job(trips, single_file=False),
        lambda: run_positional_job(lines_df, single_file=False),
        lambda: run_equal_width_job(lines_df, lines_df.limit(0)),
    )

    def build_summary_row(job_name: str, split_name: str, result: JobResult) -> tuple:
        metrics_row = result.measured
        n_usable = metrics_row.n_pairs + result.counts.get("Training rows", 0)
        return (
            job_name,
            split_name,
            n_usable,
            metrics_row.n_pairs,
            metrics_row.rmse,
            metrics_row.mae,
            metrics_row.r2,
        )

    return create_small_dataframe(
        spark,
        [
            build_summary_row("trip_indexed_job", "held_out", indexed_result),
            build_summary_row("trip_positional_job", "held_out", positional_result),
            build_summary_row("trip_equal_width_job", "training", equal_width_result),
        ],
        "job string, evaluated_on string, n_usable bigint, n_evaluated bigint, "
        "rmse double, mae double, r2 double",
    )
