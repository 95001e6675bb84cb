"""Parquet tables with exactly-once micro-batch writes.

Each write attempt creates a new folder and then adds a commit marker. Readers ignore uncommitted
folders, and a batch that is replayed after a crash is skipped if it is already committed.
Existing data is never modified or deleted.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill import storage
from fitmill.operators.frames import create_small_dataframe
from fitmill.sources.sinks import write_table

_COMMIT_MARKER = "_COMPLETE"

# Tables up to this size are fully rewritten on every batch.
SMALL_TABLE_BYTES = 32 * 1024 * 1024


class BatchLog:
    """An append-only table with one folder per micro-batch. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        committed = storage.list_folders_containing(spark, path, _COMMIT_MARKER)
        self._folders = {
            int(name.split("-")[1]): f"{path}/{name}" for name in committed
        }

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids, oldest first."""
        return sorted(self._folders)

    def before(self, batch_id: int) -> list[int]:
        return [
            committed_id for committed_id in self.batch_ids() if committed_id < batch_id
        ]

    def size_in_bytes(self, batch_ids: Sequence[int]) -> int:
        return sum(
            storage.size_in_bytes(self.spark, self._folders[batch_id])
            for batch_id in batch_ids
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folders.get, batch_ids)
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return the committed rows."""
        if batch_id not in self._folders:
            folder = f"{self.path}/batch-{batch_id:08}-{uuid.uuid4().hex[:8]}"
            write_table(df.select(self.columns), folder)
            storage.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
            self._folders[batch_id] = folder
        return self.read([batch_id])


class MergedTable:
    """A table with one row per key, computed by `merge` from any number of partial rows.

    A small table writes a new snapshot on every batch. A large one is merge-on-read: it appends
    deltas and compacts once they outgrow the snapshot, so write cost scales with batch size rather
    than table size. Snapshots are immutable, which isolates readers; superseded ones may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.snapshots = BatchLog(spark, f"{path}/snapshots", schema)
        self.changes = BatchLog(spark, f"{path}/changes", schema)
        self.merge = merge

    def _parts(self) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the deltas after it."""
        snapshot_ids = self.snapshots.batch_ids()[-1:]
        last_merged_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self.changes.batch_ids()
            if batch_id > last_merged_id
        ]

    def read(self) -> DataFrame:
        snapshot_ids, delta_ids = self._parts()
        snapshot = self.snapshots.read(snapshot_ids)
        return (
            self.merge(snapshot.unionByName(self.changes.read(delta_ids)))
            if delta_ids
            else snapshot
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch's partial rows into the table, unless the batch is already applied."""
        snapshot_ids, delta_ids = self._parts()
        if batch_id in (*snapshot_ids, *delta_ids):
            return
        snapshot_bytes = self.snapshots.size_in_bytes(snapshot_ids)
        if snapshot_bytes > max(
            SMALL_TABLE_BYTES, self.changes.size_in_bytes(delta_ids)
        ):
            self.changes.append(self.merge(df), batch_id)
        else:
            existing_df = self.snapshots.read(snapshot_ids).unionByName(
                self.changes.read(delta_ids)
            )
            self.snapshots.append(self.merge(df.unionByName(existing_df)), batch_id)


def make_sum_merge(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for running totals that groups by `keys` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*totals)

    return merge
