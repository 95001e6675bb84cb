"""Report fields, output layout and result type for end-to-end jobs."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from fitmill.operators.duration_models import DurationModel
from fitmill.operators.linear import LinearModel
from fitmill.sources.sinks import format_report, write_report, write_table
from fitmill.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Display label -> metric column for each report type, in output order.
CLASS_WEIGHTED_REPORT_FIELDS = {
    "AUC": "auc",
    "Accuracy": "accuracy",
    "Precision": "weighted_precision",
    "Recall": "weighted_recall",
}
FRAUD_CLASS_REPORT_FIELDS = {
    "AUC": "auc",
    "Accuracy": "accuracy",
    "Precision": "fraud_precision",
    "Recall": "fraud_recall",
    "F1 Score": "fraud_f1",
}
REGRESSION_REPORT_FIELDS = {"RMSE": "rmse", "R2": "r2", "MAE": "mae"}


def get_report_values(
    metrics_row: Row | None, fields: Mapping[str, str]
) -> dict[str, float | None]:
    """Map each report label to its metric value, or to None if there is no metrics row."""
    return {
        label: metrics_row[metric] if metrics_row else None
        for label, metric in fields.items()
    }


def count_rows(scored_df: DataFrame, n_input_rows: int) -> dict[str, int]:
    """Return input, unusable, training and held-out row counts for a job split by `held_out`."""
    split_counts = dict(scored_df.groupBy("held_out").count().collect())
    return {
        "Rows read": n_input_rows,
        "Unusable rows": n_input_rows - sum(split_counts.values()),
        "Training rows": split_counts.get(False, 0),
        "Held-out rows": split_counts.get(True, 0),
    }


class JobOutput:
    """The output folder of an end-to-end job.

    - `predictions`: the CSV export of the latest run
    - `metrics`: the latest run's report, as `Name: value` lines
    - `runs/<start time>`: each run's permanent artifacts: its `model`, all `scored` rows, the
      input `counts` and, for jobs that can reject input files, `refused_files`
    """

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)
        self.predictions_path = f"{self.folder}/predictions"
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:6]}"
        self.run_folder = f"{self.folder}/runs/{run_id}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{self.run_folder}/{name}")

    def report_metrics(self, values: Mapping[str, Any]) -> Mapping[str, Any]:
        return self._report(f"{self.folder}/metrics", values)

    def report_counts(self, values: Mapping[str, int]) -> Mapping[str, int]:
        return self._report(f"{self.run_folder}/counts", values)

    def report_preview(self, values: Mapping[str, float]) -> Mapping[str, float]:
        return self._report(f"{self.run_folder}/preview", values)

    def _report(self, path: str, values: Mapping[str, Any]) -> Mapping[str, Any]:
        log.info("%s\n%s", path, format_report(values))
        write_report(self.spark, path, values)
        return values


@dataclass(frozen=True)
class JobResult:
    """The predictions, model, metrics, row counts and output location of an end-to-end job."""

    predictions: DataFrame
    model: LinearModel | DurationModel
    measured: Row
    metrics: Mapping[str, Any]
    counts: Mapping[str, int]
    output: JobOutput
