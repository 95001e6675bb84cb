"""Compare tree training with exhaustive search and check invariants of fitted trees."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit, rand

from fitmill.errors import InputError
from fitmill.layouts import CONTINUOUS_FEATURES, INDEXED_FEATURES, TREE_FEATURES
from fitmill.operators import trips
from fitmill.operators.frames import MAX_CATALOG_ROWS, create_small_dataframe
from fitmill.operators.trees import growth
from fitmill.operators.trees.forest import predict, with_feature_vector
from fitmill.operators.trees.growth import (
    TreeLimits,
    fit_equal_width_tree,
    fit_quantile_tree,
)
from fitmill.operators.trees.histograms import build_equal_width_histogram
from fitmill.operators.trees.model import Node, Split
from fitmill.operators.trees.per_group import fit_tree_per_group
from fitmill.operators.trees.splits import iter_candidate_splits
from fitmill.plans import tree_training
from fitmill.sources.tables import read_table
from tests import brute_force


def create_training_df(spark, x, labels):
    features = [f"f{i}" for i in range(len(x[0]))]
    rows = np.column_stack([x, labels]).astype(float).tolist()
    schema = ", ".join(f"{name} double" for name in [*features, "label"])
    return create_small_dataframe(spark, rows, schema), features


def generate_random_examples(n_rows):
    """Generate examples with low-cardinality features, so rows fall on thresholds and splits tie."""
    rng = np.random.default_rng(n_rows)
    x = rng.integers(0, 9, (n_rows, 4)) / 10
    x = np.column_stack([x, -x[:, 0], np.full(n_rows, 3.0)])
    return x, 100 * x[:, 0] * x[:, 1] + rng.normal(size=n_rows)


def assert_same_tree(nodes, expected):
    assert nodes.keys() == expected.keys()
    for node_no, (n_rows, mean, split) in expected.items():
        assert nodes[node_no] == (n_rows, pytest.approx(mean, rel=1e-12), split)


def test_small_tree_matches_hand_computed_nodes(spark):
    df, features = create_training_df(
        spark, [[x, x] for x in range(5)], [1, 1, 1, 10, 10]
    )
    assert fit_equal_width_tree(df, features, TreeLimits(5, 4, 1)) == {
        1: Node(4.6, 5, pytest.approx(97.2), Split(feature=0, threshold=2.0)),
        2: Node(1.0, 3, 0.0),
        3: Node(10.0, 2, 0.0),
    }
    assert fit_equal_width_tree(df, features, TreeLimits(5, 4, 3)).keys() == {1}
    assert fit_equal_width_tree(df.limit(0), features) == {}


@pytest.mark.parametrize("label_offset", [0, 1e9])
def test_equal_width_trees_match_exhaustive_search(spark, monkeypatch, label_offset):
    monkeypatch.setattr(growth, "NODES_PER_PASS", 5)
    x, labels = generate_random_examples(600)
    param_grid = [TreeLimits(4, 8, 5), TreeLimits(2, 5, 100), TreeLimits(0, 2, 1)]
    trees = growth.fit_equal_width_trees(
        *create_training_df(spark, x, labels + label_offset), param_grid
    )
    for params, tree in zip(param_grid, trees, strict=True):
        nodes = {
            node_no: (
                node.n_rows,
                node.prediction,
                split and (split.feature, split.threshold),
            )
            for node_no, node in tree.items()
            for split in [node.split]
        }
        assert_same_tree(
            nodes,
            brute_force.fit_reference_equal_width_tree(
                x, labels + label_offset, params
            ),
        )


def test_per_group_trees_match_exhaustive_search(spark):
    x, labels = generate_random_examples(700)
    groups = np.repeat(range(7), [400, 100, 90, 50, 40, 19, 1])
    df, (*features, group_col) = create_training_df(
        spark, np.column_stack([x, groups]), labels
    )
    params = TreeLimits(2, 8, 10)
    node_rows = fit_tree_per_group(df, group_col, features, params).collect()
    for group_id in range(7):
        nodes = {
            row.node_no: (
                row.n_rows,
                row.prediction,
                None if row.feature is None else row[-2:],
            )
            for row in node_rows
            if row[group_col] == group_id
        }
        mask = groups == group_id
        assert_same_tree(
            nodes,
            brute_force.fit_reference_equal_width_tree(x[mask], labels[mask], params),
        )


def test_job_count_does_not_grow_with_group_count(spark):
    def count_jobs(n_groups):
        df = spark.range(8000).selectExpr(
            f"id % {n_groups} fleet", "id x0", "double(id) label"
        )
        sc = spark.sparkContext
        job_group = f"{n_groups} groups"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        nodes_df = fit_tree_per_group(df, "fleet", ["x0"], TreeLimits(1, 4, 1))
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert nodes_df.count() == 3 * n_groups
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(2000) <= count_jobs(2)


def test_row_counts_are_correct_for_nearly_equal_thresholds(spark):
    x = np.array(
        [[1 + steps * 2.0**-52, steps / 10, 5] for steps in (0, 0, 1, 2, 3, 3)]
    )
    df, features = create_training_df(spark, x, range(6))
    routed_df = with_feature_vector(df, features).withColumn("node", lit(0))
    candidates = list(
        iter_candidate_splits(build_equal_width_histogram(routed_df, 3, [16]), 0)
    )
    assert [split[:2] for split in candidates] == [
        (i, k) for i in (0, 1) for k in range(1, 16)
    ]
    for feature, _, threshold, n_left, _, impurity in candidates:
        left_mask = x[:, feature] <= threshold
        assert n_left == left_mask.sum()
        assert impurity == pytest.approx(brute_force.split_sse(np.arange(6), left_mask))


def test_no_split_when_feature_range_overflows_double(spark):
    df, features = create_training_df(spark, [[-1.7e308], [0], [1.7e308]], [1, 2, 30])
    assert fit_equal_width_tree(df, features, TreeLimits(2, 4, 1)).keys() == {1}


def test_nan_goes_right_and_threshold_value_goes_left(spark):
    df, features = create_training_df(
        spark, [[2], [-inf], [nan], [inf], [2.0001]], [1, 1, 9, 9, 9]
    )
    tree = {1: Node(0.0, split=Split(0, 2.0)), 2: Node(1.0), 3: Node(9.0)}
    assert predict(df, features, tree).where("label <> prediction").isEmpty()


def test_quantile_tree_has_no_nodes_for_empty_input(spark):
    df, features = create_training_df(spark, [[0, 1]], [5])
    assert fit_quantile_tree(df.where("label < 0"), features, features[:1]) == {}


def test_rejects_too_many_categories(spark):
    df, features = create_training_df(spark, [[0], [MAX_CATALOG_ROWS]], [5, 7])
    assert len(fit_quantile_tree(df, features)) == 3
    with pytest.raises(InputError, match="more categories"):
        fit_quantile_tree(df, features, categorical=features)


def test_categorical_split_separates_rare_categories(spark):
    categories = np.repeat(range(40), range(50, 10, -1))
    low_label_categories = (1, 4, 30, 32, 35, 39)
    labels = np.where(np.isin(categories, low_label_categories), 10, 500)
    df, features = create_training_df(spark, categories[:, None], labels)
    tree = fit_quantile_tree(df, features, categorical=features)
    assert (
        tree.keys() == {1, 2, 3}
        and tree[1].split.left_categories == low_label_categories
    )
    assert predict(df, features, tree).where("label <> prediction").isEmpty()


def test_fits_quartile_step_function_exactly(spark):
    x = np.random.default_rng(0).normal(size=(40_000, 1))
    labels = 1000 * (x > np.quantile(x, [0.25, 0.5, 0.75])).sum(axis=1)
    tree = fit_quantile_tree(
        *create_training_df(spark, x, labels), limits=TreeLimits(2, 32, 1)
    )
    assert [tree[leaf].sse for leaf in (4, 5, 6, 7)] == [0, 0, 0, 0]


def test_quantile_tree_is_independent_of_row_order_and_partitioning(spark):
    x = np.random.default_rng(0).lognormal(size=(3000, 2))
    df, features = create_training_df(spark, x, np.rint(100 * np.sin(x).sum(axis=1)))
    tree, shuffled_tree = (
        fit_quantile_tree(input_df, features, limits=TreeLimits(3, 32, 1))
        for input_df in (df, df.orderBy(rand(2)).repartition(5))
    )
    assert [node.split for node in tree.values()] == [
        node.split for node in shuffled_tree.values()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("fit", "derive", "features"),
    [
        (
            tree_training.tree_fit_categorical,
            trips.with_indexed_features,
            INDEXED_FEATURES,
        ),
        (
            tree_training.tree_fit_continuous,
            trips.with_continuous_features,
            CONTINUOUS_FEATURES,
        ),
    ],
)
def test_quantile_trees_are_greedy_and_no_worse_than_quartile_baseline(
    spark, request, tables, fit, derive, features
):
    data_dir = request.getfixturevalue(tables)
    examples_df = trips.filter_trainable(
        derive(read_table(spark, data_dir, "trips")), features
    )
    *columns, labels = brute_force.matrix(examples_df, [*features, "label"]).T
    values = dict(zip(features, columns))
    nodes = {row.node_no: row for row in fit(spark, data_dir).collect()}
    left_masks = {
        node_no: (
            values[node.feature] <= node.threshold
            if node.threshold is not None
            else np.isin(
                values[node.feature], [int(flag) for flag in node.left_flags.split(",")]
            )
        )
        for node_no, node in nodes.items()
        if node.feature
    }

    def check_subtree_sse(node_no, mask):
        node_labels = labels[mask]
        assert nodes[node_no].n_rows == len(node_labels) > 0
        assert nodes[node_no].prediction == pytest.approx(node_labels.mean())
        if node_no not in left_masks:
            return brute_force.sse(node_labels)
        split_sses = {
            i: brute_force.split_sse(node_labels, left[mask])
            for i, left in left_masks.items()
        }
        assert split_sses[node_no] <= min(split_sses.values()) * (1 + 1e-9)
        left = mask & left_masks[node_no]
        right = mask & ~left_masks[node_no]
        return check_subtree_sse(2 * node_no, left) + check_subtree_sse(
            2 * node_no + 1, right
        )

    assert max(nodes) < 64
    tree_sse = check_subtree_sse(1, np.ones(len(labels), bool))
    assert tree_sse <= brute_force.quartile_tree_sse(np.column_stack(columns), labels)


def test_quantile_thresholds_are_within_rank_tolerance(spark, sample_dir, empty_dir):
    examples_df = trips.build_tree_examples(read_table(spark, sample_dir, "trips"))
    x = brute_force.matrix(examples_df, TREE_FEATURES)
    threshold_rows = sorted(
        tree_training.tree_quantile_thresholds(spark, sample_dir).collect()
    )
    assert len(threshold_rows) == 310
    assert threshold_rows == sorted(
        threshold_rows, key=lambda row: (row.feature, row.threshold)
    )
    for feature, k, threshold in threshold_rows:
        values = x[:, feature]
        tolerance = 0.001 * len(x) + 1
        assert threshold in values
        assert (values < threshold).sum() <= k / 32 * len(x) + tolerance
        assert (values <= threshold).sum() >= k / 32 * len(x) - tolerance
    assert tree_training.tree_quantile_thresholds(spark, empty_dir).isEmpty()
