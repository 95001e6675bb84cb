"""Helpers for configuring and running Structured Streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from fitmill.sources.tables import stream_table
from fitmill.workspace import cached, resolve_output_folder

# Use one partition: Spark creates a state store per shuffle partition, even for tiny state.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "1"}

# Keep unbounded state on disk in RocksDB, and checkpoint only each batch's changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    `files_per_batch` limits each micro-batch. With an `interval`, such as "1 minute", the job polls
    for new files until it is stopped; without one it processes the available files and exits.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def batch_time() -> Column:
    """Return the micro-batch timestamp in epoch millis, unique per batch and stable on replay."""
    return unix_millis(current_timestamp())


def _get_session_with_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if key in conf or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


class StreamJob:
    """Manages the sources, output folder and checkpoint of one streaming job.

    If `conf` is given, the job runs in a separate session so the caller's config is unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        trigger: TriggerConfig,
        conf: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = _get_session_with_conf(spark, conf) if conf else spark
        self._data_dir, self._pace = data_dir, trigger
        self.folder = resolve_output_folder(spark, output_dir)

    def arriving(self, table: str) -> DataFrame:
        return stream_table(
            self.spark, self._data_dir, table, self._pace.files_per_batch
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query with the configured trigger and block until it terminates."""
        interval = self._pace.interval
        trigger_kwargs = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        writer = writer.trigger(**trigger_kwargs).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` with each micro-batch and its id, replaying the last after a crash."""
        self.run(stream_df.writeStream.foreachBatch(process_batch))

    def run_updates(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        always_read: bool = False,
    ) -> None:
        """Like `run_batches`, for an aggregation in update mode. Batches hold the updated groups.

        State is only committed when a batch is evaluated, so each is materialized with a count
        first. Pass `always_read` to skip the count if `process_batch` reads every batch in full,
        including replayed batches that are already written.
        """

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if not always_read:
                    batch_df.count()
                process_batch(batch_df, batch_id)

        self.run(
            stream_df.writeStream.outputMode("update").foreachBatch(
                process_cached_batch
            )
        )
