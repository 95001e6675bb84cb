"""Tests that saved trip duration trees score with their training features and reject mismatches."""

import json
import random

import pytest
from pyspark.sql.functions import col, reverse

from fitmill.errors import InputError
from fitmill.operators import trips
from fitmill.plans.saved_models import score_with_saved_models, trip_saved_model_job
from fitmill.plans.tree_scoring import trip_metrics_report
from fitmill.sources.tables import read_table
from tests import tables

SLOW_FLAGS = ["NO", "y"]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Return (data dir, models path, job result) for data where SLOW_FLAGS trips take much longer."""
    folder = tmp_path_factory.mktemp("saved")
    edge_cases = tables.make_edge_case_tables()
    labeled = [tables.make_trip(random.Random(i), f"t{i}") for i in range(2000)]
    for row in labeled:
        row["trip_duration"] += 50_000 * (row["store_and_fwd_flag"] in SLOW_FLAGS)
    unseen = {
        **labeled[0],
        "id": "unseen",
        "store_and_fwd_flag": "new",
        "sent_at": tables.START,
    }
    unlabeled = [
        {**row, "id": f"u{i}"} for i, row in enumerate(edge_cases["unlabeled_trips"])
    ]
    data_dir = tables.write_tables(
        folder, trips=labeled, unlabeled_trips=[*unlabeled, unseen]
    )
    return (
        data_dir,
        f"{folder}/out/models",
        trip_saved_model_job(spark, data_dir, f"{folder}/out"),
    )


def test_decision_path_matches_trip_features(spark, saved):
    data_dir, _, result = saved
    raw_df = read_table(spark, data_dir, "unlabeled_trips")
    categorical_df = raw_df.dropna(subset=trips.FLAG_COLUMN).withColumn(
        "flag_index", col(trips.FLAG_COLUMN)
    )
    continuous_df = trips.with_continuous_features(raw_df).drop(trips.FLAG_COLUMN)
    features_by_variant = {
        "categorical": trips.with_route_features(categorical_df),
        "continuous": continuous_df,
        "equal_width": trips.with_tree_features(raw_df).drop(trips.FLAG_COLUMN),
    }
    for variant, df in features_by_variant.items():
        features_by_id = {row.id: row for row in df.collect() if None not in tuple(row)}
        scored_rows = result.where(col("variant") == variant).collect()
        assert sorted(row.id for row in scored_rows) == sorted(features_by_id)
        for row in scored_rows:
            node_no = 1
            for name, rule in json.loads(row.path):
                value = features_by_id[row.id][name]
                goes_left = value in rule if name == "flag_index" else value <= rule
                node_no = 2 * node_no + (not goes_left)
            assert node_no == row.node_no > 1


def test_categories_are_saved_as_strings_and_unseen_values_go_right(saved):
    unseen = saved[2].where("variant = 'categorical' AND id = 'unseen'").first()
    name, left_categories = json.loads(unseen.path)[0]
    assert name == "flag_index" and set(left_categories) == {"N", *tables.FLAGS} - {
        None,
        *SLOW_FLAGS,
    }
    assert unseen.y_pred > 50_000


def test_reloaded_leaf_predicts_mean_training_label(spark, saved):
    data_dir, models_path, _ = saved
    scored_df = score_with_saved_models(
        models_path, read_table(spark, data_dir, "trips")
    )
    leaves = (
        scored_df.groupBy("variant", "node_no", "y_pred").avg("trip_duration").collect()
    )
    assert len({leaf.variant for leaf in leaves}) == 3
    assert all(y_pred == pytest.approx(mean) for *_, y_pred, mean in leaves)


def test_feature_mismatch_raises_input_error(spark, saved, tmp_path):
    data_dir, models_path, _ = saved
    raw_df = read_table(spark, data_dir, "unlabeled_trips")
    nodes_df = spark.read.parquet(models_path)
    with pytest.raises(InputError, match="need the columns vendor_id"):
        score_with_saved_models(models_path, raw_df.drop("vendor_id"))
    nodes_df.withColumn("features", reverse("features")).write.parquet(
        f"{tmp_path}/reversed"
    )
    with pytest.raises(InputError, match="cannot be derived"):
        score_with_saved_models(f"{tmp_path}/reversed", raw_df)
    nodes_df.write.parquet(f"{tmp_path}/tree_nodes.parquet")
    with pytest.raises(InputError, match="numbers other features"):
        trip_metrics_report(spark, str(tmp_path))


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    unlabeled = tables.make_edge_case_tables()["unlabeled_trips"]
    data_dir = tables.write_tables(tmp_path, unlabeled_trips=unlabeled)
    assert trip_saved_model_job(spark, data_dir).isEmpty()
