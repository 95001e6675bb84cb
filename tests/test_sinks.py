"""Tests of the on-disk layout and contents of exports and reports."""

import math

import pytest

from fitmill.errors import OutputError
from fitmill.layouts import CARD_FEATURES
from fitmill.operators import cards
from fitmill.operators.frames import create_small_dataframe
from fitmill.plans.card_preparation import card_labeled_examples
from fitmill.plans.fraud_runs import fraud_predictions_export
from fitmill.plans.fraud_scoring import fraud_metrics_report
from fitmill.plans.tree_scoring import trip_metrics_report, trip_prediction_text_export
from fitmill.plans.trip_runs import trip_residuals_export
from fitmill.sources import sinks
from fitmill.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.outputs import (
    read_csv_rows,
    read_single_csv,
    list_part_files,
    read_report,
    snapshot_folder,
)
from tests.tables import IDS


@pytest.mark.parametrize(
    ("export", "header"),
    [
        (
            fraud_predictions_export,
            "txn_id,Time,Amount,Class,prediction,fraud_probability",
        ),
        (trip_residuals_export, "id,label,prediction,residual"),
    ],
)
def test_repeated_export_leaves_one_file_per_run(
    spark, awkward_dir, tmp_path, export, header
):
    (tmp_path / "notes.txt").write_text("not the job's")
    export(spark, awkward_dir, str(tmp_path))
    exported_df = export(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(exported_df, awkward_dir, export.__name__)
    files = [read_single_csv(folder) for folder in tmp_path.glob("*/run_name=*")]
    assert [file_header for file_header, _ in files] == [header] * exported_df.select(
        "run_name"
    ).distinct().count()
    assert sum(len(lines) for _, lines in files) == exported_df.count()
    assert (tmp_path / "notes.txt").exists()


def test_sinks_do_not_overwrite_externally_written_directory(spark, tmp_path):
    path = str(tmp_path / "out")
    spark.range(3).write.csv(path)
    before = snapshot_folder(tmp_path)
    for write in (
        lambda: sinks.write_csv(spark.range(1), path),
        lambda: sinks.write_report(spark, path, {"Name": 1}),
        lambda: sinks.write_table(spark.range(1), path),
    ):
        with pytest.raises(OutputError, match="exists already"):
            write()
    assert snapshot_folder(tmp_path) == before


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    texts = [*IDS, "a\nb", "c\r\n", "text", "\ufeffmark", "\x00", " "]
    numbers = [None, math.nan, math.inf, -math.inf, -0.0, 5e-324, 0.1 + 0.2, 2e23, 1e7]
    rows = [(text, number) for text in texts for number in numbers]
    df = create_small_dataframe(spark, rows, "text string, number double")
    written_rows = sinks.write_csv(df, str(tmp_path / "out")).collect()
    assert sorted(repr(tuple(row)) for row in written_rows) == sorted(map(repr, rows))
    assert {text for text, _ in read_single_csv(tmp_path / "out")[1]} == set(texts)


@pytest.mark.parametrize("export", [trip_residuals_export, trip_prediction_text_export])
def test_multi_file_export_contains_same_rows(
    spark, awkward_dir, tmp_path, configure, export
):
    configure("adaptive.coalescePartitions.enabled", False)
    exported_df = export(spark, awkward_dir, f"{tmp_path}/out", single_file=False)
    assert_matches_sql(exported_df, awkward_dir, export.__name__)
    files = list_part_files(tmp_path)
    assert len(files) > len(list(tmp_path.rglob("*_name=*")))
    assert len({tuple(read_csv_rows(path)[0]) for path in files}) == 1


@pytest.mark.parametrize("write", [sinks.write_csv, sinks.publish_predictions])
def test_multi_file_write_preserves_partitioning(spark, tmp_path, write):
    df = spark.range(30, numPartitions=3).selectExpr(
        "string(id) id", "double(id div 10) y_pred"
    )
    write(df, f"{tmp_path}/out", single_file=False)
    values_by_file = [
        {y_pred for _, y_pred in read_csv_rows(path)[1:]}
        for path in list_part_files(tmp_path)
    ]
    assert values_by_file == [{"0.0"}, {"1.0"}, {"2.0"}]


def test_export_accepts_existing_empty_directory(spark, tmp_path):
    (tmp_path / "out").mkdir()
    for n_rows in (3, 2):
        assert sinks.write_csv(spark.range(n_rows), f"{tmp_path}/out").count() == n_rows


def test_published_predictions_have_header_and_are_never_overwritten(
    spark, awkward_dir, tmp_path
):
    exported_df = trip_prediction_text_export(spark, awkward_dir, f"{tmp_path}/out")
    header, lines = read_single_csv(tmp_path / "out" / "tree_name=lone")
    assert header == "id,y_pred"
    tree_rows = exported_df.where("tree_name = 'lone'").collect()
    assert sorted(lines) == sorted([row.id, "840.0"] for row in tree_rows)
    assert read_single_csv(tmp_path / "out" / "tree_name=rootless") == ("id,y_pred", [])
    before = snapshot_folder(tmp_path)
    with pytest.raises(OutputError, match="exists already"):
        trip_prediction_text_export(spark, awkward_dir, f"{tmp_path}/out")
    assert snapshot_folder(tmp_path) == before


def test_report_is_written_for_each_stored_model(spark, awkward_dir, tmp_path):
    fraud_metrics_report(spark, awkward_dir, str(tmp_path))
    report = read_report(tmp_path / "reports" / "model_name=zero")
    assert list(report) == [
        "Coefficients",
        "Intercept",
        "AUC",
        "Accuracy",
        "Precision",
        "Recall",
    ]
    assert (report["Coefficients"], report["AUC"]) == (
        f"[{','.join(['0.0'] * 29)}]",
        "0.5",
    )

    metrics_df = trip_metrics_report(spark, awkward_dir, str(tmp_path)).where(
        "tree_name = 'sound'"
    )
    report = read_report(tmp_path / "reports" / "tree_name=sound")
    assert list(report) == ["RMSE", "R2", "MAE"]
    assert report == {row.metric: repr(row.value) for row in metrics_df.collect()}


def test_written_examples_match_usable_transactions(spark, awkward_dir, tmp_path):
    card_labeled_examples(spark, awkward_dir, str(tmp_path))
    usable_rows = cards.usable(
        read_table(spark, awkward_dir, "card_transactions")
    ).collect()
    expected = [
        (row.txn_id, row["class"], [row[name] for name in CARD_FEATURES])
        for row in usable_rows
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/examples").collect()) == sorted(
        expected
    )
