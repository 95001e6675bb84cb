"""Tests of splits, folds and batches: sizes, randomness and invariance to order and partitioning."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, rand

from fitmill.operators import cards
from fitmill.operators.sampling import (
    Holdout,
    assign_minibatches,
    allocate_class_quotas,
    random_split,
    stratified_folds,
    stratified_split,
)
from fitmill.plans.card_preparation import (
    card_minibatch_assignment,
    card_stratified_split,
)
from fitmill.plans.trip_preparation import trip_random_split
from fitmill.sources.tables import read_table
from tests.compare import assert_same_rows


def create_labelled_df(spark, n_genuine, n_fraud):
    return spark.range(n_genuine + n_fraud).selectExpr(
        "id", f"int(id < {n_fraud}) AS label"
    )


def read_train_test_split(spark, folder):
    train_df, test_df = (
        spark.read.parquet(f"{folder}/split/side={side}") for side in ("train", "test")
    )
    return train_df.selectExpr("*", "false AS held_out").union(
        test_df.selectExpr("*", "true")
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: random_split(df, ["id"], Holdout(seed=seed)),
        lambda df, seed: stratified_split(df, "id", "label", Holdout(seed=seed)),
        lambda df, seed: stratified_folds(df, "id", "label", seed=seed),
        lambda df, seed: assign_minibatches(df, "id", 2, 50, seed),
    ],
    ids=["random", "stratified", "folds", "batches"],
)
def test_sampling_depends_on_seed_but_not_order_or_partitioning(spark, draw):
    df = create_labelled_df(spark, 900, 100)
    baseline = sorted(draw(df, 42).collect())
    assert sorted(draw(df.orderBy(rand(1)).repartition(3), 42).collect()) == baseline
    assert sorted(draw(df, 43).collect()) != baseline


def test_trip_split_is_keyed_by_id_and_writes_all_rows(spark, sample_dir, tmp_path):
    split_df = trip_random_split(spark, sample_dir, str(tmp_path))
    written_df = read_train_test_split(spark, tmp_path)
    assert_same_rows(
        written_df.drop("held_out"), read_table(spark, sample_dir, "trips")
    )
    assert_same_rows(written_df.select("id", "held_out"), split_df)
    trips = written_df.select("id", "vendor_id", "held_out").distinct()
    assert trips.count() == trips.select("id").distinct().count()
    counts_df = trips.rollup("vendor_id").agg(count("*"), count_if("held_out"))
    for _, n_ids, n_held_out in counts_df.collect():
        assert abs(n_held_out - 0.2 * n_ids) <= 2 * math.sqrt(n_ids) + 1


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_splits_handle_holdout_fraction_of_zero_or_one(spark, share):
    df = create_labelled_df(spark, 40, 10)
    holdout = Holdout(share)
    splits = random_split(df, ["id"], holdout), stratified_split(
        df, "id", "label", holdout
    )
    assert [split_df.where("held_out").count() for split_df in splits] == [
        50 * share
    ] * 2


def test_class_quotas_avoid_floating_point_error():
    assert allocate_class_quotas({0: 10, 1: 5}, 0.2) == {0: 2, 1: 1}
    assert sum(allocate_class_quotas({0: 93, 1: 7}, 0.07).values()) == 7


@pytest.mark.parametrize(
    ("n_genuine", "n_fraud"), [(0, 0), (1, 0), (1, 1), (14, 1), (30_001, 977)]
)
def test_stratified_split_has_exact_size_and_preserves_class_ratio(
    spark, n_genuine, n_fraud
):
    split_df = stratified_split(
        create_labelled_df(spark, n_genuine, n_fraud), "id", "label"
    )
    holdout_counts = Counter(row.label for row in split_df.where("held_out").collect())
    total = n_genuine + n_fraud
    assert holdout_counts.total() == math.ceil(total / 5)
    assert abs(holdout_counts[1] * total - holdout_counts.total() * n_fraud) < max(
        total, 1
    )


def test_card_split_writes_all_labeled_transactions(spark, awkward_dir, tmp_path):
    split_df = card_stratified_split(spark, awkward_dir, str(tmp_path))
    written_df = read_train_test_split(spark, tmp_path)
    labeled_df = read_table(spark, awkward_dir, "card_transactions").where(
        "class IN (0, 1)"
    )
    assert_same_rows(written_df.drop("held_out"), labeled_df)
    assert_same_rows(written_df.select("txn_id", "class", "held_out"), split_df)
    assert split_df.where("held_out").count() == math.ceil(labeled_df.count() / 5)


@pytest.mark.parametrize(("n_genuine", "n_fraud"), [(1003, 3), (20_000, 701)])
def test_fold_sizes_per_class_differ_by_at_most_one(spark, n_genuine, n_fraud):
    folds = stratified_folds(
        create_labelled_df(spark, n_genuine, n_fraud), "id", "label"
    )
    counts = Counter((row.label, row.fold) for row in folds.collect())
    for label, total in enumerate([n_genuine, n_fraud]):
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == total and max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize("n_rows", [0, 1, 7, 8, 9, 64, 67])
def test_all_batches_except_last_are_full(spark, n_rows):
    rows = assign_minibatches(
        spark.range(n_rows), "id", epochs=3, batch_size=8
    ).collect()
    for epoch in (1, 2, 3):
        epoch_rows = [row for row in rows if row.epoch == epoch]
        assert sorted(row.id for row in epoch_rows) == list(range(n_rows))
        assert sorted(row.batch_no for row in epoch_rows) == [
            i // 8 for i in range(n_rows)
        ]


def test_batch_assignment_is_independent_of_id_order_and_other_epochs(
    spark, sample_dir
):
    assignments = card_minibatch_assignment(spark, sample_dir).toArrow().to_pandas()
    batches = assignments.pivot(index="txn_id", columns="epoch", values="batch_no")
    n_usable = cards.usable(read_table(spark, sample_dir, "card_transactions")).count()
    assert batches.shape == (n_usable, 10)
    batches[0] = np.arange(n_usable) // 1024
    for epoch in range(1, 11):
        for earlier_epoch in range(epoch):
            observed = (
                batches.groupby([epoch, earlier_epoch])
                .size()
                .unstack(fill_value=0)
                .to_numpy()
            )
            expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n_usable
            # 52 is the chi-squared critical value for 16 degrees of freedom at p = 1e-5.
            assert ((observed - expected) ** 2 / expected).sum() < 52


@pytest.mark.parametrize("n_rows", [1200, 2400])
def test_partial_batches_overlap_at_chance_level_across_epochs(spark, n_rows):
    last_batch_no, last_batch_size = divmod(n_rows, 1024)
    rows = (
        assign_minibatches(spark.range(n_rows), "id")
        .where(col("batch_no") == last_batch_no)
        .collect()
    )
    ids_by_epoch = [
        {row.id for row in rows if row.epoch == epoch} for epoch in range(1, 11)
    ]
    expected_overlap = last_batch_size**2 / n_rows
    for ids_a, ids_b in combinations(ids_by_epoch, 2):
        assert abs(len(ids_a & ids_b) - expected_overlap) < 4 * math.sqrt(
            expected_overlap
        )
