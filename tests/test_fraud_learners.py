"""Test logistic regression training against single-machine reference optimisers."""

import json
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, rand

from fitmill.errors import TrainingDataError
from fitmill.layouts import CARD_FEATURES
from fitmill.operators import adam, cards, minibatch
from fitmill.operators.frames import create_small_dataframe
from fitmill.operators.logistic import (
    fit_unweighted,
    fit_weighted,
    compute_training_stats,
)
from fitmill.operators.minibatch import Schedule, fit_minibatch
from fitmill.plans import fraud_training
from fitmill.plans.ingest import card_scan_strict
from fitmill.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    balanced_weights,
    card_matrix,
    fraud_weights,
    log_losses,
    compute_optimal_loss,
    relative_loss_reduction,
)

DATA_VARIANTS = {
    "unchanged": {},
    "constant": {"v1": "0.1D", "v2": "0D"},
    "collinear": {"v2": "2 * v1"},
    "separable": {"v5": "class * 3D + abs(sin(txn_id))"},
    "far from zero": {"v3": "v3 + 1e4"},
    "wild": {"v4": "if(txn_id = 5, 1e9, v4 + class)"},
}


def usable(spark, data_dir):
    return cards.usable(read_table(spark, data_dir, "card_transactions"))


def load_data_variant(spark, data_dir, variant):
    columns = {name: expr(sql) for name, sql in DATA_VARIANTS[variant].items()}
    df = usable(spark, data_dir).withColumns(columns)
    return df, compute_training_stats(df, CARD_FEATURES, "class"), *card_matrix(df)


@pytest.mark.parametrize("change", DATA_VARIANTS)
def test_weighted_fit_converges_to_optimal_loss(spark, awkward_dir, change):
    df, stats, x, labels = load_data_variant(spark, awkward_dir, change)
    model = fit_weighted(df, stats)
    weights = balanced_weights(labels)
    loss = np.average(
        log_losses(x @ model.weights + model.intercept, labels), weights=weights
    )
    assert loss < compute_optimal_loss(x, labels, weights) + 1e-3
    assert change != "constant" or model.weights[:2] == (0, 0)


@pytest.mark.parametrize("change", DATA_VARIANTS)
def test_unweighted_fit_converges_to_optimal_loss_without_intercept(
    spark, awkward_dir, change
):
    df, stats, x, labels = load_data_variant(spark, awkward_dir, change)
    model = fit_unweighted(df, stats)
    assert model.intercept == 0
    optimal_loss = compute_optimal_loss(x, labels, np.ones(len(x)), intercept=False)
    assert log_losses(x @ model.weights, labels).mean() < optimal_loss + 1e-3


def test_reported_coefficients_are_optimal(spark, sample_dir):
    x, labels = card_matrix(usable(spark, sample_dir))
    coefs_df = fraud_training.logreg_fit_weighted(spark, sample_dir)
    terms, stddevs, scaled_coefs = zip(*coefs_df.collect())
    assert terms == (*CARD_FEATURES, "intercept")
    assert stddevs == pytest.approx([*x.std(axis=0, ddof=1), 1])
    weights = balanced_weights(labels)
    losses = log_losses(x / stddevs[:-1] @ scaled_coefs[:-1] + scaled_coefs[-1], labels)
    assert (
        np.average(losses, weights=weights)
        < compute_optimal_loss(x, labels, weights) + 1e-4
    )

    terms, unweighted_coefs = zip(
        *fraud_training.logreg_fit_no_intercept(spark, sample_dir).collect()
    )
    assert (terms[-1], unweighted_coefs[-1]) == ("intercept", 0)
    optimal_loss = compute_optimal_loss(x, labels, np.ones(len(x)), intercept=False)
    assert log_losses(x @ unweighted_coefs[:-1], labels).mean() < optimal_loss + 1e-4


@pytest.mark.parametrize("keep", ["class = 0", "class = 1", "false"])
def test_rejects_training_data_with_missing_class(spark, awkward_dir, keep):
    df = usable(spark, awkward_dir)
    with pytest.raises(TrainingDataError):
        compute_training_stats(df.where(keep), CARD_FEATURES, "class")
    with pytest.raises(TrainingDataError):
        fit_weighted(df.where(keep), compute_training_stats(df, CARD_FEATURES, "class"))


def test_single_adam_step_matches_manual_calculation(spark):
    examples = [(1, 1.0, 1), (2, -1.0, 0), (3, 2.0, 0), (4, 0.0, 0)]
    df = create_small_dataframe(spark, examples, "id int, x double, y int")
    (report,) = fit_minibatch(
        df, "id", compute_training_stats(df, ["x"], "y"), Schedule(epochs=1)
    ).history
    assert report.last_batch_loss == pytest.approx(1.5 * np.log(2))
    assert list(report.scaled_model.terms().values()) == pytest.approx(
        [0.001, 0], abs=1e-9
    )


def test_full_batch_training_matches_reference_adam(spark, awkward_dir):
    df, stats, x, labels = load_data_variant(spark, awkward_dir, "unchanged")
    fit = fit_minibatch(
        df, "txn_id", stats, Schedule(rate=0.05, epochs=4, batch_size=10_000)
    )
    z = brute_force.standardise_with_intercept(x)
    expected = brute_force.fit_sequential_adam(
        z, labels, fraud_weights(labels), 4, 10_000, 0.05
    )
    assert list(fit.history[-1].scaled_model.terms().values()) == pytest.approx(
        expected, abs=1e-6
    )
    assert x @ fit.model.weights + fit.model.intercept == pytest.approx(
        z @ expected, abs=1e-5
    )


def test_minibatch_loss_reduction_is_comparable_to_sequential_adam(spark, sample_dir):
    x, labels = card_matrix(usable(spark, sample_dir))
    z = brute_force.standardise_with_intercept(x)
    weights = fraud_weights(labels)

    def compute_loss(coefs):
        return (weights * log_losses(z @ coefs, labels)).mean()

    history = (
        fraud_training.logreg_fit_minibatch(spark, sample_dir).toArrow().to_pandas()
    )
    assert len(history) == 300
    for _, epoch in history.groupby("epoch"):
        assert epoch.loss.tolist() == pytest.approx(
            [compute_loss(epoch.coefficient.to_numpy())] * 30
        )
    initial_loss = compute_loss(np.zeros(30))
    sequential_reduction = initial_loss - compute_loss(
        brute_force.fit_sequential_adam(z, labels, weights)
    )
    assert initial_loss - history.loss.iloc[-1] > 0.6 * sequential_reduction


@pytest.mark.parametrize("n_shards", [1, 16])
def test_loss_reduction_is_maintained_just_above_shard_boundary(spark, n_shards):
    features = ["a", "b", "c"]
    df = spark.range(n_shards * Schedule.shard_size + 1, numPartitions=4).selectExpr(
        "id",
        "int(rand(1) < 0.05) AS y",
        *(f"randn({i + 2}) + 0.5 * y AS {name}" for i, name in enumerate(features)),
    )
    model = fit_minibatch(df, "id", compute_training_stats(df, features, "y")).model
    x, labels = np.hsplit(brute_force.matrix(df, [*features, "y"]), [3])
    margins = x @ model.weights + model.intercept
    labels = labels.ravel()
    assert relative_loss_reduction(margins, x, labels, fraud_weights(labels)) > 0.6


def test_sharded_training_uses_configured_learning_rate_and_reports_single_batch_loss(
    spark,
):
    df = spark.range(40).selectExpr("id", "double(id % 2) AS x", "int(id % 2) AS y")
    stats = compute_training_stats(df, ["x"], "y")
    single_step_schedule = Schedule(rate=0.01, epochs=1, batch_size=10, shard_size=10)
    (report,) = fit_minibatch(df, "id", stats, single_step_schedule).history
    assert 0.0099 < report.scaled_model.weights[0] < 0.0201

    single_row_schedule = Schedule(rate=1e-9, epochs=1, batch_size=1, shard_size=2)
    (report,) = fit_minibatch(
        df, "id", stats, single_row_schedule, positive_weight=5
    ).history
    assert round(report.last_batch_loss / np.log(2), 5) in (1, 5)


def test_minibatch_training_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir
):
    df, stats, *_ = load_data_variant(spark, awkward_dir, "unchanged")
    original_model, shuffled_model = (
        fit_minibatch(
            input_df, "txn_id", stats, Schedule(epochs=2, batch_size=16, shard_size=50)
        ).model
        for input_df in (df, df.orderBy(rand(5)).repartition(7))
    )
    assert original_model == shuffled_model


@pytest.fixture
def shards_at_once(monkeypatch):
    """Record the shard count of each Arrow batch sent to a Python worker in the first epoch."""
    shard_counts = []
    original_run_epoch = minibatch._run_epoch

    def count_shards(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    def run_epoch_spy(shards, epoch, n_rows):
        if epoch.number == 1:
            shard_counts.extend(
                row.n for row in shards.mapInArrow(count_shards, "n bigint").collect()
            )
        return original_run_epoch(shards, epoch, n_rows)

    monkeypatch.setattr(minibatch, "_run_epoch", run_epoch_spy)
    return shard_counts


def test_worker_loads_one_shard_at_a_time_when_shards_exceed_cores(
    spark, shards_at_once
):
    n_shards = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(50 * n_shards).selectExpr("id", "sin(id) AS x", "int(id % 2) AS y")
    schedule = Schedule(epochs=1, batch_size=10, shard_size=50)
    fit_minibatch(df, "id", compute_training_stats(df, ["x"], "y"), schedule)
    assert shards_at_once == [1] * n_shards


def test_variant_comparison_loads_one_shard_at_a_time_per_worker(
    spark, awkward_dir, monkeypatch, shards_at_once
):
    n_cores = spark.sparkContext.defaultParallelism
    shard_size = max(usable(spark, awkward_dir).count() // (2 * n_cores), 1)
    schedule = Schedule(epochs=1, batch_size=shard_size, shard_size=shard_size)
    monkeypatch.setattr(
        fraud_training, "fit_minibatch", partial(fit_minibatch, schedule=schedule)
    )
    fraud_training.fraud_variant_comparison(spark, awkward_dir)
    assert len(shards_at_once) > n_cores and set(shards_at_once) == {1}


def test_pack_shard_sorts_by_key_with_single_copy():
    rng = np.random.default_rng(0)
    keys = rng.permutation(20_000)
    raw = rng.normal(size=(20_000, 30))
    table = pa.table(
        {"shard": np.zeros(len(raw), np.int32), "key": keys, "values": list(raw)}
    )
    chunked_table = pa.Table.from_batches(table.to_batches(1500))
    tracemalloc.start()
    try:
        packed = adam.pack_shard(chunked_table, [1.0] * 29, [2.0] * 29)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    matrix = np.column_stack([(raw[:, :-1] - 1) / 2, np.ones(len(raw)), raw[:, -1]])
    assert packed.to_pylist() == [
        {"shard": 0, "matrix": matrix[np.argsort(keys)].tobytes()}
    ]
    assert peak_bytes < 1.5 * matrix.nbytes


def test_each_fold_is_scored_by_optimal_out_of_fold_model(spark, sample_dir, tmp_path):
    scores_df = fraud_training.fraud_cross_validation(spark, sample_dir, str(tmp_path))
    df = (
        usable(spark, sample_dir)
        .join(scores_df, ["txn_id", "class"], "full")
        .orderBy("txn_id")
    )
    x, labels = card_matrix(df)
    folds, probabilities = brute_force.matrix(df, ["fold", "fraud_probability"]).T
    x = np.column_stack([x, np.ones(len(x))])
    margins = np.log(probabilities / (1 - probabilities))
    metrics_df = spark.read.parquet(f"{tmp_path}/fold_metrics")
    assert metrics_df.columns == [
        "fold",
        "auc",
        "fraud_precision",
        "fraud_recall",
        "fraud_f1",
    ]
    fold_metrics = {fold: metrics for fold, *metrics in metrics_df.collect()}
    for fold in range(5):
        held_out = folds == fold
        coefs = np.linalg.lstsq(x[held_out], margins[held_out])[0]
        assert x[held_out] @ coefs == pytest.approx(margins[held_out], abs=1e-6)
        weights = balanced_weights(labels[~held_out])
        loss = np.average(
            log_losses(x[~held_out] @ coefs, labels[~held_out]), weights=weights
        )
        assert (
            loss
            < compute_optimal_loss(
                x[~held_out], labels[~held_out], weights, intercept=False
            )
            + 1e-4
        )
        predicted_fraud = margins[held_out] > 0
        is_fraud = labels[held_out] == 1
        precision = is_fraud[predicted_fraud].mean()
        recall = predicted_fraud[is_fraud].mean()
        auc = brute_force.pairwise_auc(margins[held_out], labels[held_out])
        f1 = 2 * precision * recall / (precision + recall)
        assert fold_metrics[fold] == pytest.approx([auc, precision, recall, f1])
    assert fold_metrics.pop(None) == pytest.approx(
        np.mean(list(fold_metrics.values()), axis=0)
    )


def test_variant_metrics_are_consistent_with_reported_weights(spark, awkward_dir):
    x, labels = card_matrix(cards.usable(card_scan_strict(spark, awkward_dir)))
    variants = fraud_training.fraud_variant_comparison(spark, awkward_dir).collect()
    assert {row.variant for row in variants} == {"weighted", "plain", "minibatch"}
    for row in variants:
        *weights, intercept = json.loads(row.weights)
        margins = x @ weights + intercept
        assert (row.n_train, row.n_test) == (usable(spark, awkward_dir).count(), len(x))
        assert row.auc == pytest.approx(brute_force.pairwise_auc(margins, labels))
        assert row.accuracy == pytest.approx(((margins > 0) == labels).mean())
        assert row.fraud_precision == pytest.approx(labels[margins > 0].mean())
        assert row.fraud_recall == pytest.approx((margins[labels == 1] > 0).mean())

    x, labels = card_matrix(usable(spark, awkward_dir))
    design_matrix = np.column_stack([x, np.ones(len(x))])
    unit_weights = np.ones(len(x))
    margins = {row.variant: design_matrix @ json.loads(row.weights) for row in variants}
    for variant, weights in (
        ("weighted", balanced_weights(labels)),
        ("plain", unit_weights),
    ):
        loss = np.average(log_losses(margins[variant], labels), weights=weights)
        assert (
            loss
            < compute_optimal_loss(x, labels, weights, intercept=variant == "weighted")
            + 1e-3
        )
    assert (
        relative_loss_reduction(margins["minibatch"], x, labels, fraud_weights(labels))
        > 0.6
    )
