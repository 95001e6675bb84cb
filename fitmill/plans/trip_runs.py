"""Evaluate the trip duration predictions that external runs wrote to `trip_estimates`.

Trips are deduplicated and outliers are retained. Duplicate and rescored predictions are all
included, unless a report states that it uses only the latest prediction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.operators import runs
from fitmill.operators.regression_metrics import (
    error_quantiles,
    regression_metrics,
    with_residual,
)
from fitmill.operators.runs import RUN_COLUMN
from fitmill.sources.sinks import write_csv
from fitmill.sources.tables import read_table
from fitmill.workspace import resolve_output_folder


def _read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_estimates")


def _load_labeled_estimates(
    spark: SparkSession, data_dir: str, *extra_exprs: str
) -> DataFrame:
    trips = read_table(spark, data_dir, "trips")
    return runs.join_trip_labels(_read_estimates(spark, data_dir), trips, *extra_exprs)


def _load_latest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_residual(
        runs.get_latest_per_run(
            _load_labeled_estimates(spark, data_dir), "id", "prediction"
        )
    )


def trip_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 for each run."""
    metrics = regression_metrics(_load_labeled_estimates(spark, data_dir), [RUN_COLUMN])
    return metrics.select(RUN_COLUMN, "n_pairs", "rmse", "mae", "r2")


def trip_error_by_vendor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's errors by vendor and pickup hour to show where it underperforms."""
    labeled = _load_labeled_estimates(
        spark, data_dir, "vendor_id", "hour(pickup_datetime) AS pickup_hour"
    )
    return regression_metrics(labeled, [RUN_COLUMN, "vendor_id", "pickup_hour"]).drop(
        "r2"
    )


def trip_error_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute error quantiles for each run, since a few day-long trips can dominate the RMSE."""
    return error_quantiles(
        _load_labeled_estimates(spark, data_dir), [RUN_COLUMN], percentiles
    )


def trip_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of each pair of runs, using their latest predictions for shared trips."""
    metric_exprs = {
        "a_closer": "count_if({a} < {b})",
        "b_closer": "count_if({b} < {a})",
        "mae_a": "avg({a})",
        "mae_b": "avg({b})",
        "rmse_a": "sqrt(avg({a} * {a}))",
        "rmse_b": "sqrt(avg({b} * {b}))",
    }
    abs_errors = _load_latest_residuals(spark, data_dir).withColumn(
        "outcome", F.abs("residual")
    )
    return runs.compare_runs(
        abs_errors,
        "id",
        runs.list_run_names(_read_estimates(spark, data_dir)),
        metric_exprs,
    )


def trip_residuals_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Export the latest prediction and residual per run and trip as CSV; return the written rows.

    The output under `residuals` is partitioned by run and overwritten on every export.
    """
    residuals = _load_latest_residuals(spark, data_dir).select(
        RUN_COLUMN, "id", "label", "prediction", "residual"
    )
    path = f"{resolve_output_folder(spark, output_dir)}/residuals"
    return write_csv(residuals, path, [RUN_COLUMN], single_file)
