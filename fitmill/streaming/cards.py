"""Streaming jobs for card transactions and their fraud scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from fitmill.layouts import CARD_FEATURES
from fitmill.operators import cards
from fitmill.operators.classification_metrics import (
    CONFUSION_COLUMNS,
    confusion_matrix,
    with_rates,
)
from fitmill.operators.frames import create_small_dataframe
from fitmill.operators.joins import build_key_range_filter
from fitmill.operators.linear import score_with_models
from fitmill.operators.runs import join_fraud_labels
from fitmill.operators.scaling import MOMENTS_SCHEMA, compute_feature_moments
from fitmill.sources.models import load_linear_models
from fitmill.sources.tables import read_table
from fitmill.streaming.runner import SMALL_STATE_CONF, TriggerConfig, StreamJob
from fitmill.streaming.tables import BatchLog, MergedTable, make_sum_merge

_HOURLY_KEY = ("run_name", "hour_start")


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit an alert for each incoming transaction that a saved model classifies as fraud.

    Alerts are appended to `alerts`, a plain Parquet table.
    """
    job = StreamJob(spark, data_dir, output_dir, trigger)
    transactions = cards.complete(job.arriving("card_transactions"))
    alerts = (
        score_with_models(
            transactions, CARD_FEATURES, load_linear_models(spark, data_dir)
        )
        .where("margin > 0")
        .select("model_name", "txn_id", "time_s", "amount", "fraud_probability")
    )
    path = f"{job.folder}/alerts"
    job.run(alerts.writeStream.format("parquet").option("path", path))
    return spark.read.schema(alerts.schema).parquet(path)


def _open_statistics_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/statistics", MOMENTS_SCHEMA)


def read_scaler_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest row count, mean and both standard deviations for each feature."""
    stats_log = _open_statistics_log(spark, output_dir)
    return stats_log.read(stats_log.batch_ids()[-1:])


def stream_card_scaler_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain running feature means and standard deviations, so scalers need no separate scan.

    The streaming state holds one row per feature.
    """
    job = StreamJob(spark, data_dir, output_dir, trigger, SMALL_STATE_CONF)
    stats_log = _open_statistics_log(spark, job.folder)

    def write_stats(stats_df: DataFrame, batch_id: int) -> None:
        # Collect even if a replayed batch is already written: state is only committed on evaluation.
        stats_log.append(
            create_small_dataframe(spark, stats_df.collect(), MOMENTS_SCHEMA).coalesce(
                1
            ),
            batch_id,
        )

    moments = compute_feature_moments(
        cards.complete(job.arriving("card_transactions")), CARD_FEATURES
    )
    job.run(moments.writeStream.outputMode("complete").foreachBatch(write_stats))
    return read_scaler_stats(spark, job.folder)


def _open_hourly_table(spark: SparkSession, folder: str) -> MergedTable:
    schema = "run_name string, hour_start timestamp_ntz, tp bigint, fp bigint, fn bigint, tn bigint"
    return MergedTable(spark, f"{folder}/hourly", schema, make_sum_merge(*_HOURLY_KEY))


def read_hourly_confusion(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current confusion matrix, precision and recall for each run and clock hour."""
    rates = with_rates(_open_hourly_table(spark, output_dir).read())
    return rates.select(
        *_HOURLY_KEY, *CONFUSION_COLUMNS, "fraud_precision", "fraud_recall"
    )


def stream_fraud_hourly_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each run's hourly confusion matrix as its scores arrive.

    Labels are joined per micro-batch, where hot keys (frequently rescored transactions) can be
    handled separately; a stream-static join would send all scores for such a key to one task. Only
    the transaction key ranges that contain the batch's ids are scanned.
    """
    job = StreamJob(spark, data_dir, output_dir, trigger)
    transactions = read_table(spark, data_dir, "card_transactions")
    hourly_table = _open_hourly_table(spark, job.folder)

    def update_confusion_counts(scores: DataFrame, batch_id: int) -> None:
        labeled_df = join_fraud_labels(
            scores, transactions.where(build_key_range_filter(scores, "txn_id"))
        )
        windowed_df = labeled_df.withColumn(
            "hour_start", window("scored_at", "1 hour")["start"]
        )
        hourly_table.apply(confusion_matrix(windowed_df, _HOURLY_KEY), batch_id)

    job.run_batches(job.arriving("fraud_scores"), update_confusion_counts)
    return read_hourly_confusion(spark, job.folder)
