"""Three end-to-end fraud jobs: load, split, fit, score, evaluate and export.

Each `run_*` function takes the loaded input and writes to a `JobOutput`. Metrics and the export
cover the held-out rows. The model is saved with weights for unscaled features, using the
`linear_weights` schema. With `single_file=False`, the export is written as part files in parallel.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fitmill.errors import naming_unreadable_files
from fitmill.operators import cards
from fitmill.operators.cards import CSV_HEADER_NAMES, LABEL
from fitmill.operators.classes import count_classes
from fitmill.operators.classification_metrics import (
    CONFUSION_COLUMNS,
    FRAUD_RATE_COLUMNS,
    evaluate,
)
from fitmill.operators.frames import union_all
from fitmill.operators.linear import LinearModel, score
from fitmill.operators.logistic import (
    fit_unweighted,
    fit_weighted,
    compute_training_stats,
)
from fitmill.operators.minibatch import Schedule, fit_minibatch
from fitmill.operators.sampling import Holdout, random_split, stratified_split
from fitmill.operators.scaling import Scaler
from fitmill.plans.reports import (
    CLASS_WEIGHTED_REPORT_FIELDS,
    FRAUD_CLASS_REPORT_FIELDS,
    JobOutput,
    JobResult,
    count_rows,
    get_report_values,
)
from fitmill.sources.card_files import read_card_files
from fitmill.sources.files import load
from fitmill.sources.lines import LINE_KEY
from fitmill.sources.models import build_weights_table
from fitmill.sources.sinks import write_csv
from fitmill.workspace import cached, run_concurrently

_PREDICTION_COLUMNS = ("prediction", "fraud_probability")
_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class _Trained:
    """A fitted model with the header entries and metric fields for its report."""

    name: str
    model: LinearModel
    opening: Mapping[str, Any]
    metric_lines: Mapping[str, str]


def _evaluate_and_export(
    trained: _Trained,
    split: DataFrame,
    keys: Sequence[str],
    n_input_rows: int,
    output_dir: str | None,
    single_file: bool,
) -> JobResult:
    """Score all rows of a train/test split once, then evaluate and export the held-out rows."""
    spark = split.sparkSession
    output = JobOutput(spark, output_dir)
    columns = [*keys, *CSV_HEADER_NAMES, "held_out", *_PREDICTION_COLUMNS, "margin"]
    scored = output.keep("scored", score(split, trained.model).select(columns))
    held_out = scored.where("held_out")
    export_df = held_out.select(
        *CSV_HEADER_NAMES, *_PREDICTION_COLUMNS
    ).withColumnsRenamed(CSV_HEADER_NAMES)
    metrics_row, counts, *_ = run_concurrently(
        spark,
        lambda: evaluate(held_out.withColumnRenamed(LABEL, "label")).first(),
        lambda: output.report_counts(count_rows(scored, n_input_rows)),
        lambda: write_csv(export_df, output.predictions_path, single_file=single_file),
        lambda: output.keep(
            "model", build_weights_table(spark, {trained.name: trained.model})
        ),
    )
    report_entries = {
        **trained.opening,
        **get_report_values(metrics_row, trained.metric_lines),
    }
    metrics = output.report_metrics(report_entries)
    return JobResult(
        scored.drop("margin"), trained.model, metrics_row, metrics, counts, output
    )


@naming_unreadable_files()
def run_weighted_job(
    transactions: DataFrame,
    output_dir: str | None = None,
    holdout: Holdout = Holdout(),
    profile_training_only: bool = False,
    single_file: bool = True,
) -> JobResult:
    """Scale features to unit standard deviation and fit with class weights and an intercept.

    Scaling factors and class weights are computed from all usable rows by default. Set
    `profile_training_only` to use only the training rows and avoid leakage from the held-out set.
    """
    split = random_split(cards.usable(transactions), ["txn_id"], holdout)
    training = split.where("NOT held_out")
    stats_input = training if profile_training_only else split
    stats = compute_training_stats(
        stats_input, cards.feature_columns(transactions), LABEL
    )
    model = fit_weighted(training, stats)
    scaled_model = model.scaled(Scaler.unit_deviation(stats.moments))
    report_header = {
        "Coefficients": scaled_model.weights,
        "Intercept": scaled_model.intercept,
    }
    trained = _Trained("weighted", model, report_header, CLASS_WEIGHTED_REPORT_FIELDS)
    return _evaluate_and_export(
        trained, split, ["txn_id"], transactions.count(), output_dir, single_file
    )


@naming_unreadable_files()
def run_plain_job(
    lines: DataFrame,
    output_dir: str | None = None,
    holdout: Holdout = Holdout(),
    fail_fast: bool = False,
    single_file: bool = True,
) -> JobResult:
    """Parse card files with strict validation and fit without class weights or an intercept.

    Rejected files are listed in the `refused_files` table, or fail the job if `fail_fast` is set.
    """
    scan = read_card_files(lines, fail_fast)
    with cached(scan.rows) as transactions:
        split = random_split(cards.usable(transactions), LINE_KEY, holdout)
        training = split.where("NOT held_out")
        model = fit_unweighted(
            training,
            compute_training_stats(
                training, cards.feature_columns(transactions), LABEL
            ),
        )
        report_header = {
            "Model Weights": model.weights,
            "Model Intercept": model.intercept,
        }
        trained = _Trained("plain", model, report_header, CLASS_WEIGHTED_REPORT_FIELDS)
        result = _evaluate_and_export(
            trained, split, LINE_KEY, transactions.count(), output_dir, single_file
        )
    result.output.keep("refused_files", scan.refused)
    return result


@naming_unreadable_files()
def run_minibatch_job(
    transactions: DataFrame,
    output_dir: str | None = None,
    holdout: Holdout = Holdout(),
    schedule: Schedule = Schedule(),
    single_file: bool = True,
) -> JobResult:
    """Train in mini-batches on a stratified split, standardising with training set statistics.

    The report starts with each epoch's last batch loss and covers only the fraud class. The run's
    `preview` shows the predictions for the first held-out rows.
    """
    usable = cards.usable(transactions)
    split, class_counts = run_concurrently(
        transactions.sparkSession,
        lambda: stratified_split(usable, "txn_id", LABEL, holdout),
        lambda: count_classes(usable, LABEL),
    )
    training = split.where("NOT held_out")
    stats = compute_training_stats(training, cards.feature_columns(transactions), LABEL)
    fit = fit_minibatch(
        training, "txn_id", stats, schedule, class_counts.genuine_per_fraud
    )
    trained = _Trained(
        "minibatch", fit.model, fit.loss_lines(), FRAUD_CLASS_REPORT_FIELDS
    )
    result = _evaluate_and_export(
        trained, split, ["txn_id"], transactions.count(), output_dir, single_file
    )
    preview_rows = (
        result.predictions.where("held_out").orderBy("txn_id").take(_PREVIEW_ROWS)
    )
    preview = {f"Transaction {row.txn_id}": row.prediction for row in preview_rows}
    result.output.report_preview(preview)
    return result


def fraud_weighted_job(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Run `run_weighted_job` on a table directory or CSV path and return all usable rows, scored."""
    return run_weighted_job(
        load(spark, source, "card_transactions"), **options
    ).predictions


def fraud_plain_job(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Run `run_plain_job` on a table directory or CSV path and return all usable lines, scored."""
    return run_plain_job(load(spark, source, "card_lines"), **options).predictions


def fraud_minibatch_job(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Run `run_minibatch_job` on a table directory or CSV path and return all usable rows, scored."""
    result = run_minibatch_job(load(spark, source, "card_transactions"), **options)
    return result.predictions.drop("time_s", "amount")


def fraud_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three fraud jobs and return their holdout metrics in one table.

    `auc` is computed from the jobs' output probabilities. If a job has no held-out rows, its
    holdout counts are 0 and all ratios are null.
    """
    jobs = (fraud_weighted_job, fraud_plain_job, fraud_minibatch_job)
    job_calls = (partial(job, spark, data_dir, single_file=False) for job in jobs)
    results = run_concurrently(spark, *job_calls)
    columns = (
        "held_out",
        f"{LABEL} AS label",
        "prediction",
        "fraud_probability AS margin",
    )
    scored = union_all(
        df.selectExpr(f"'{job.__name__}' AS job", *columns)
        for job, df in zip(jobs, results)
    )
    metrics = evaluate(scored.where("held_out"), ["job"])
    return (
        scored.groupBy("job")
        .count()
        .join(metrics, "job", "left")
        .selectExpr(
            "job",
            "count AS n_usable",
            "nvl(n_pairs, 0) AS n_test",
            *(f"nvl({name}, 0) AS {name}" for name in CONFUSION_COLUMNS),
            "auc",
            "accuracy",
            "weighted_precision",
            "weighted_recall",
            *FRAUD_RATE_COLUMNS,
        )
    )
