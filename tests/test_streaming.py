"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from fitmill import storage
from fitmill.operators.joins import join_many_to_one
from fitmill.streaming import tables as stream_tables
from fitmill.streaming import trips as trip_streams
from fitmill.streaming.runner import TriggerConfig
from fitmill.streaming.tables import BatchLog, MergedTable, make_sum_merge
from fitmill.streaming.trips import (
    read_ingested,
    stream_trip_daily_error,
    stream_trip_ingest,
)
from tests.compare import assert_matches_sql, find_query
from tests.outputs import list_part_files
from tests.tables import START, add_file, make_edge_case_tables, make_trip, write_tables

STREAMED_TABLES = {
    "stream_fraud_scoring": ["card_transactions"],
    "stream_card_scaler_stats": ["card_transactions"],
    "stream_fraud_hourly_confusion": ["fraud_scores"],
    "stream_trip_ingest": ["trip_lines"],
    "stream_trip_prediction_upsert": ["unlabeled_trips"],
    "stream_tree_leaf_refresh": ["trips"],
    "stream_trip_daily_error": ["trips", "trip_estimates"],
}


def remove_last_commit(output_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_resumed_stream_does_not_drop_or_duplicate_rows(spark, tmp_path, name):
    tables = make_edge_case_tables()
    job = find_query(name)
    output_dir = tmp_path / "out"
    initial_tables = {table: tables[table][::3] for table in STREAMED_TABLES[name]}
    data_dir = write_tables(tmp_path / "data", **{**tables, **initial_tables})
    assert_matches_sql(job(spark, data_dir, str(output_dir)), data_dir, name)

    remove_last_commit(output_dir)
    for table in initial_tables:
        add_file(data_dir, table, tables[table][1::3])
        add_file(data_dir, table, [])
        add_file(data_dir, table, tables[table][2::3], days_old=30)
    resumed_df = job(spark, data_dir, str(output_dir), TriggerConfig(files_per_batch=1))
    assert_matches_sql(resumed_df, data_dir, name)
    assert_matches_sql(job(spark, data_dir, str(output_dir)), data_dir, name)


def test_running_stream_ingests_new_files_and_allows_concurrent_reads(spark, tmp_path):
    lines = make_edge_case_tables()["trip_lines"]
    data_dir = write_tables(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(stream_trip_ingest, spark, data_dir, output_dir, trigger)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            add_file(data_dir, "trip_lines", lines)
            while not any(progress.numInputRows for progress in query.recentProgress):
                query.processAllAvailable()
            valid_df, quarantined_df = read_ingested(spark, output_dir)
            assert valid_df.count() + quarantined_df.count() == len(lines)
            assert set(quarantined_df.drop("status").collect()) < set(lines)
        finally:
            query.stop()
    assert_matches_sql(future.result(), data_dir, "stream_trip_ingest")


def test_recovers_from_partially_written_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_touch = storage.touch

    def failing_touch(session, location):
        if "daily/snapshots/batch-00000001" in location:
            raise OSError("made-up storage failure")
        original_touch(session, location)

    args = (spark, awkward_dir, str(tmp_path), TriggerConfig(files_per_batch=1))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(storage, "touch", failing_touch)
        stream_trip_daily_error(*args)
    assert_matches_sql(
        stream_trip_daily_error(*args), awkward_dir, "stream_trip_daily_error"
    )


def test_batch_reads_only_relevant_pending_estimates(spark, tmp_path, monkeypatch):
    """Each batch has ten trips, estimates for the next batch's trips, and three orphan estimates."""
    data_dir = write_tables(tmp_path / "data")
    rng = random.Random(0)
    n_batches = 20
    for batch_id in range(n_batches):
        add_file(
            data_dir, "trips", [make_trip(rng, f"{batch_id}-{i}") for i in range(10)]
        )
        estimates = [(f"{batch_id + 1}-{i}", "run", 600.0, START) for i in range(13)]
        add_file(data_dir, "trip_estimates", estimates)
    original_read, rows_read = BatchLog.read, []

    def counting_read(log, batch_ids=None):
        df = original_read(log, batch_ids)
        if "waiting_estimates" in log.path:
            rows_read.append(
                sum(pq.read_metadata(path).num_rows for path in df.inputFiles())
            )
        return df

    monkeypatch.setattr(BatchLog, "read", counting_read)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    original_conf = session.conf.getAll
    result = stream_trip_daily_error(
        session, data_dir, f"{tmp_path}/out", TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result, data_dir, "stream_trip_daily_error")
    assert max(rows_read) == 13 and len(rows_read) <= 3 * n_batches
    latest_dirs = [
        max(path.iterdir()) for path in sorted(tmp_path.glob("out/waiting_estimates/*"))
    ]
    assert [len(pq.read_table(path)) for path in latest_dirs] == [3] * (
        n_batches - 1
    ) + [13]
    assert session.conf.getAll == original_conf


def test_estimates_are_joined_once_and_only_to_matching_trips(
    spark, tmp_path, monkeypatch
):
    """The first batch has one estimate; the second has two more and all the trips."""
    data_dir = write_tables(
        tmp_path / "data", trip_estimates=[("t0", "run", 600.0, START)]
    )
    rng = random.Random(0)
    output_dir = f"{tmp_path}/out"
    stream_trip_daily_error(spark, data_dir, output_dir)
    add_file(data_dir, "trips", [make_trip(rng, f"t{i}") for i in range(50)])
    add_file(
        data_dir,
        "trip_estimates",
        [(trip_id, "run", 600.0, START) for trip_id in ("t1", "lost")],
    )
    n_joined = spark.sparkContext.accumulator(0)
    lookup_ids = []

    @udf("boolean")
    def count_row():
        n_joined.add(1)
        return True

    def spy_join(df, lookup_df, *args):
        lookup_ids.extend(row.id for row in lookup_df.collect())
        return join_many_to_one(df, lookup_df, *args).where(
            count_row.asNondeterministic()()
        )

    monkeypatch.setattr(trip_streams, "join_many_to_one", spy_join)
    result = stream_trip_daily_error(spark, data_dir, output_dir)
    assert_matches_sql(result, data_dir, "stream_trip_daily_error")
    assert (n_joined.value, sorted(lookup_ids)) == (3, ["t0", "t1"])


def test_edge_case_estimates_join_trips_in_either_arrival_order(spark, tmp_path):
    def make_completed_trip(trip_id, **overrides):
        return {
            "id": trip_id,
            "pickup_datetime": START,
            "trip_duration": 100,
            **overrides,
        }

    def make_estimates(*trip_ids):
        runs = [("run", 97.0), ("run", 97.0), ("run", None), (None, 104.0)]
        return [(trip_id, *run, START) for trip_id in trip_ids for run in runs]

    invalid_trips = [
        make_completed_trip("open", trip_duration=None),
        make_completed_trip("undated", pickup_datetime=None),
    ]
    unmatched_ids = [None, "open", "undated", *(f"lost{i}" for i in range(20))]
    data_dir = write_tables(
        tmp_path / "data",
        trips=[
            make_completed_trip("early"),
            make_completed_trip("early"),
            make_completed_trip(None),
            *invalid_trips,
        ],
        trip_estimates=make_estimates("", *unmatched_ids),
    )
    assert stream_trip_daily_error(spark, data_dir, f"{tmp_path}/out").isEmpty()
    add_file(
        data_dir,
        "trips",
        [make_completed_trip(""), make_completed_trip(""), make_completed_trip(None)],
    )
    add_file(data_dir, "trip_estimates", make_estimates("early", None))
    result = stream_trip_daily_error(spark, data_dir, f"{tmp_path}/out")
    expected = [(None, START.date(), 2, 4.0, 4.0), ("run", START.date(), 4, 3.0, 3.0)]
    assert result.orderBy("run_name").collect() == expected
    rewritten_dir = max(min(tmp_path.glob("out/waiting_estimates/*")).iterdir())
    assert [len(pq.read_table(path)) for path in list_part_files(rewritten_dir)] == [
        3 * len(unmatched_ids)
    ]


def test_large_table_compacts_only_when_changes_exceed_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_tables, "SMALL_TABLE_BYTES", 0)
    table = MergedTable(
        spark, str(tmp_path), "id bigint, n bigint", make_sum_merge("id")
    )
    sizes = [5000, 10, 10, 9000, 10, 10]
    for batch_id, size in enumerate(sizes):
        for _ in ("first attempt", "replay"):
            table.apply(spark.range(size).selectExpr("id", "1L AS n"), batch_id)
    assert (table.snapshots.batch_ids(), table.changes.batch_ids()) == (
        [0, 4],
        [1, 2, 3, 5],
    )
    expected = {key: sum(key < size for size in sizes) for key in range(9000)}
    assert dict(table.read().collect()) == expected
