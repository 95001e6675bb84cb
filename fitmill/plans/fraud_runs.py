"""Evaluate the fraud scores that external runs wrote to `fraud_scores`.

Duplicate and rescored rows are all included unless a report states that it uses the latest score.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from fitmill.functions.logistic import log_loss, sigmoid
from fitmill.operators import classification_metrics as metrics
from fitmill.operators import runs
from fitmill.operators.calibration import calibrate, fit_isotonic_curves
from fitmill.operators.cards import CSV_HEADER_NAMES, LABEL, filter_labeled
from fitmill.operators.classes import count_classes
from fitmill.operators.ranking import slice_bounds
from fitmill.operators.runs import RUN_COLUMN
from fitmill.sources.sinks import write_csv
from fitmill.sources.tables import read_table
from fitmill.workspace import resolve_output_folder, run_concurrently, stage


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "fraud_scores"),
        read_table(spark, data_dir, "card_transactions"),
    )


def _load_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.join_fraud_labels(*_read_inputs(spark, data_dir))


def _load_labeled_scores_and_bounds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[float]]:
    """Load labelled scores and margin slice bounds concurrently, since both scan the scores."""
    scores, transactions = _read_inputs(spark, data_dir)
    labeled_scores, bounds = run_concurrently(
        spark,
        lambda: runs.join_fraud_labels(scores, transactions),
        lambda: slice_bounds(runs.filter_finite_scores(scores), "margin"),
    )
    return labeled_scores, bounds


def _compute_confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_rates(
        metrics.confusion_matrix(_load_labeled_scores(spark, data_dir), [RUN_COLUMN])
    )


def fraud_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    labeled_scores, bounds = _load_labeled_scores_and_bounds(spark, data_dir)
    return metrics.evaluate(labeled_scores, [RUN_COLUMN], bounds).select(
        RUN_COLUMN, "n_fraud", "n_genuine", "auc"
    )


def fraud_auc_binned(
    spark: SparkSession, data_dir: str, n_bins: int = 1000
) -> DataFrame:
    """Approximate each run's ROC AUC by binning, which avoids sorting the scores."""
    return metrics.binned_auc(
        _load_labeled_scores(spark, data_dir), [RUN_COLUMN], n_bins
    )


def fraud_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve, with the precision at each point."""
    labeled_scores, bounds = _load_labeled_scores_and_bounds(spark, data_dir)
    return metrics.roc_curve(labeled_scores, [RUN_COLUMN], bounds)


def fraud_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and support-weighted precision and recall."""
    return _compute_confusion_rates(spark, data_dir).select(
        RUN_COLUMN, "n_pairs", "accuracy", "weighted_precision", "weighted_recall"
    )


def fraud_positive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and fraud-class metrics such as precision and recall."""
    return _compute_confusion_rates(spark, data_dir).select(
        RUN_COLUMN, *metrics.CONFUSION_COLUMNS, *metrics.FRAUD_RATE_COLUMNS
    )


def fraud_weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean weighted log loss.

    The positive-class weight is the genuine-to-fraud ratio across all transactions.
    """
    scores, transactions = _read_inputs(spark, data_dir)
    pos_weight = count_classes(transactions, LABEL).genuine_per_fraud
    return (
        runs.join_fraud_labels(scores, transactions)
        .groupBy(RUN_COLUMN)
        .agg(
            count("*").alias("n_pairs"),
            lit(pos_weight).cast("double").alias("pos_weight"),
            avg(log_loss(col("margin"), col("label"), pos_weight)).alias("loss"),
        )
    )


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud-class metrics at each decision threshold and flag each run's best threshold."""
    return metrics.threshold_sweep(
        _load_labeled_scores(spark, data_dir), [RUN_COLUMN]
    ).select(
        RUN_COLUMN,
        "threshold_pct",
        "tp",
        "fp",
        "fn",
        *metrics.FRAUD_RATE_COLUMNS,
        "is_best",
    )


def fraud_run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare correctness for each pair of runs, using their latest scores on shared transactions."""
    scores, transactions = _read_inputs(spark, data_dir)
    latest = runs.get_latest_per_run(
        runs.join_fraud_labels(scores, transactions), "txn_id", "margin"
    )
    agg_templates = {
        "both_right": "count_if({a} = label AND {b} = label)",
        "only_a_right": "count_if({a} = label AND {b} <> label)",
        "only_b_right": "count_if({a} <> label AND {b} = label)",
        "both_wrong": "count_if({a} <> label AND {b} <> label)",
        "both_flag": "count_if({a} = 1 AND {b} = 1)",
    }
    outcomes = latest.withColumnRenamed("prediction", "outcome")
    return runs.compare_runs(
        outcomes, "txn_id", runs.list_run_names(scores), agg_templates
    )


def fraud_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each run's latest score per transaction to a calibrated fraud probability.

    Class weights inflate a model's raw probabilities. An isotonic regression is fitted per run on
    the scores of labelled transactions (flagged by `is_example`) and applied to all its scores.
    """
    scores, transactions = _read_inputs(spark, data_dir)
    latest = runs.get_latest_per_run(
        runs.filter_finite_scores(scores), "txn_id", "margin"
    ).drop("scored_at")
    labels = filter_labeled(transactions).select("txn_id", col(LABEL).alias("label"))
    staged_scores = stage(latest.join(labels, "txn_id", "left"))
    curves = fit_isotonic_curves(staged_scores.where("label IS NOT NULL"), RUN_COLUMN)
    return calibrate(staged_scores, curves, RUN_COLUMN).selectExpr(
        RUN_COLUMN,
        "txn_id",
        "margin",
        "label IS NOT NULL AS is_example",
        "calibrated_probability",
    )


def fraud_predictions_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Export each run's latest score per transaction as CSV and return the exported rows.

    The `predictions` directory is partitioned by run and overwritten on every export.
    """
    scores, transactions = _read_inputs(spark, data_dir)
    details = transactions.select("txn_id", *CSV_HEADER_NAMES)
    latest = runs.get_latest_per_run(
        runs.join_transactions(scores, details), "txn_id", "margin"
    )
    probability = sigmoid(col("margin")).alias("fraud_probability")
    export_df = latest.select(RUN_COLUMN, *details.columns, "prediction", probability)
    path = f"{resolve_output_folder(spark, output_dir)}/predictions"
    stored = write_csv(
        export_df.withColumnsRenamed(CSV_HEADER_NAMES), path, [RUN_COLUMN], single_file
    )
    return stored.toDF(*export_df.columns)
