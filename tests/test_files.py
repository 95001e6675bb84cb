"""Test reading CSV files from disk and reporting rejected files. All data is synthetic."""

import gzip
import random
from datetime import datetime

import pytest

from fitmill.errors import InputError
from fitmill.operators.frames import create_small_dataframe
from fitmill.plans.ingest import (
    card_scan_strict,
    csv_infer_schema,
    trip_scan_labeled,
    trip_scan_unlabeled,
)
from fitmill.sources.files import read_card_csv, read_lines, read_trip_csv
from fitmill.sources.inference import infer_schemas
from fitmill.sources.sinks import write_csv
from fitmill.sources.tables import SCHEMAS, read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    NOT_NUMBERS,
    NUMBERS,
    TIMES,
    TRIP_COLUMNS,
    to_line_rows,
    make_trip_line,
    write_tables,
)


@pytest.fixture
def tiny_splits(configure):
    configure("files.maxPartitionBytes", 700)


@pytest.mark.usefixtures("tiny_splits")
def test_line_numbers_are_correct_across_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(600)]
    (tmp_path / "unix.csv").write_text("\n".join(lines))
    (tmp_path / "windows.csv").write_bytes(
        "\r\n".join([*lines, ""]).encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    rows = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == list(enumerate(lines, start=1)) * 3


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("infer_types", [True, False])
def test_transaction_ids_are_sequential_across_files(spark, tmp_path, infer_types):
    for file_name, txn_ids in (("a.csv", range(1, 301)), ("b.csv", range(301, 401))):
        lines = [
            f'{txn_id},{"n/a" if txn_id == 5 else 0.5},9.5,"{txn_id % 3}"'
            for txn_id in txn_ids
        ]
        (tmp_path / file_name).write_text(
            "\n".join(["Time, V.1 ,AMOUNT,Class", *lines])
        )
    transactions_df = read_card_csv(spark, str(tmp_path), infer_types)
    assert transactions_df.columns == ["txn_id", "time_s", "v.1", "amount", "class"]
    assert sorted(transactions_df.collect()) == [
        (txn_id, txn_id, None if txn_id == 5 else 0.5, 9.5, [0, 1, None][txn_id % 3])
        for txn_id in range(1, 401)
    ]


@pytest.mark.parametrize("other_time", ["2023-11-05 01:30:00", "11/5/2023 1:30"])
def test_pickup_times_are_preserved_across_dst_transitions(spark, tmp_path, other_time):
    times = ["2023-03-12 02:30:00", other_time]
    lines = [
        make_trip_line(random.Random(0), TRIP_COLUMNS, pickup_datetime=text)
        for text in times
    ]
    (tmp_path / "trips.csv").write_text("\n".join([",".join(TRIP_COLUMNS), *lines]))
    actual = [
        row.pickup_datetime for row in read_trip_csv(spark, str(tmp_path)).collect()
    ]
    assert actual == [datetime(2023, 3, 12, 2, 30), datetime(2023, 11, 5, 1, 30)]


@pytest.mark.parametrize("read", [read_lines, read_card_csv, read_trip_csv])
def test_error_reports_missing_path(spark, tmp_path, read):
    with pytest.raises(InputError, match="cannot read .*absent.csv"):
        read(spark, f"{tmp_path}/absent.csv")


def test_trips_round_trip_through_csv(spark, awkward_dir, tmp_path):
    trips_df = read_table(spark, awkward_dir, "trips")
    write_csv(trips_df, f"{tmp_path}/trips")
    actual_df = read_trip_csv(spark, f"{tmp_path}/trips", multi_line=True)
    expected_df = trips_df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in actual_df.dtypes)
    )
    assert {"", None} < {row.store_and_fwd_flag for row in expected_df.collect()}
    assert_same_rows(actual_df, expected_df)


def test_numeric_ids_and_flags_are_preserved_as_strings(spark, tmp_path):
    expected = [("007", "01"), ("7", "1")]
    lines = [
        make_trip_line(
            random.Random(0), TRIP_COLUMNS, id=trip_id, store_and_fwd_flag=flag
        )
        for trip_id, flag in expected
    ]
    (tmp_path / "trips.csv").write_text("\n".join([",".join(TRIP_COLUMNS), *lines]))
    assert (
        read_trip_csv(spark, str(tmp_path)).select("id", "store_and_fwd_flag").collect()
        == expected
    )


def test_error_reports_missing_columns(spark, tmp_path):
    (tmp_path / "cards.csv").write_text("Time,V1\n1,2")
    with pytest.raises(InputError, match="lacks amount, class"):
        read_card_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("scan", "first", "another"),
    [
        (card_scan_strict, "blank.csv: line 5 is not", "refused short.csv"),
        (
            trip_scan_labeled,
            "blank_header.csv",
            "lacking.csv: the header lacks passenger_count",
        ),
        (
            trip_scan_unlabeled,
            "blank_header.csv: the header lacks id,",
            "refused no_header.csv",
        ),
    ],
)
def test_rejected_files_are_reported_or_raise_with_fail_fast(
    spark, awkward_dir, tmp_path, caplog, scan, first, another
):
    scan(spark, awkward_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/refused_files").count() == caplog.text.count(
        "refused "
    )
    assert first in caplog.text and another in caplog.text
    with pytest.raises(InputError, match=first):
        scan(spark, awkward_dir, fail_fast=True)


def test_infers_narrowest_type_that_fits_all_values(spark):
    expected = {
        "1|-2147483648| +0000000002147483647\xa0": "int",
        "1|2147483648|-9223372036854775808": "bigint",
        "1|9223372036854775808": "double",
        '5.|"1.5"|1234567890.5|NaN|-inf|1e3': "double",
        "2024-02-29 00:00:00|2023-12-31 23:59:59| 2023-1-1  1:1:1": "timestamp",
        "2023-02-29 00:00:00": "string",
        "2023-04-31 00:00:00": "string",
        "2023-04-30 00:00": "string",
        "1|2023-01-01 00:00:00": "string",
        "1/2/2023 03:04:05": "string",
        "e5": "string",
        "nano": "string",
        '"1,5"': "string",
        '| |""': "string",
    }
    files = {values: ["header", *values.split("|")] for values in expected}
    inferred_df = infer_schemas(
        create_small_dataframe(spark, to_line_rows(files), SCHEMAS["card_lines"])
    )
    assert dict(inferred_df.select("file_name", "inferred_type").collect()) == expected


def test_inferred_type_is_independent_of_adjacent_field(spark, tmp_path):
    values = [*NUMBERS, *NOT_NUMBERS, *TIMES, "7", "1.5", "1.5e3", "1.5.3", "word"]
    files = {
        f"{left},{right}": ["a,b", f"{left},{right}"]
        for left in values
        for right in values
    }
    data_dir = write_tables(tmp_path, card_lines=to_line_rows(files))
    assert_matches_sql(csv_infer_schema(spark, data_dir), data_dir, "csv_infer_schema")
