"""Test probability calibration and feature importance against reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from fitmill.layouts import TREE_FEATURES
from fitmill.operators import trips
from fitmill.operators.calibration import calibrate, fit_isotonic_curves
from fitmill.operators.frames import create_small_dataframe
from fitmill.plans.fraud_runs import fraud_score_calibration
from fitmill.plans.tree_scoring import tree_feature_importance
from fitmill.sources.models import load_trees
from fitmill.sources.tables import read_table
from tests import brute_force, tables


def compute_isotonic_regression(margins, labels):
    """Return the distinct margins and their isotonic fit, computed with the max-min formula."""
    distinct, inverse = np.unique(margins, return_inverse=True)
    counts, sums = (
        np.append(0, np.bincount(inverse, weights).cumsum())
        for weights in (None, labels)
    )
    with np.errstate(invalid="ignore"):
        means = (sums - sums[:, None]) / (counts - counts[:, None])
    return distinct, [
        means[: i + 1, i + 1 :].min(axis=1).max() for i in range(len(distinct))
    ]


def test_calibrated_latest_scores_match_isotonic_fit_per_run(spark, awkward_dir):
    input_tables = tables.make_edge_case_tables()
    latest_margins = defaultdict(dict)
    labels = {
        row["txn_id"]: row.get("class") for row in input_tables["card_transactions"]
    }
    scores_df = read_table(spark, awkward_dir, "fraud_scores").where(
        "abs(margin) < double('inf')"
    )
    for row in scores_df.orderBy("scored_at", "margin").collect():
        latest_margins[row.run_name][row.txn_id] = row.margin
    expected = {}
    for run, margins in latest_margins.items():
        labeled_ids = [txn_id for txn_id in margins if labels.get(txn_id) in (0, 1)]
        curve = labeled_ids and compute_isotonic_regression(
            *zip(*((margins[key], labels[key]) for key in labeled_ids))
        )
        for txn_id, margin in margins.items():
            fitted = pytest.approx(np.interp(margin, *curve)) if labeled_ids else None
            expected[run, txn_id] = (margin, txn_id in labeled_ids, fitted)
    rows = fraud_score_calibration(spark, awkward_dir).collect()
    assert len(rows) == len(expected) and {row[:2]: row[2:] for row in rows} == expected


def test_calibration_interpolates_extreme_margins_and_returns_null_for_unfitted_runs(
    spark,
):
    examples = [("a", -1.5e308, 0), ("a", 1.5e308, 1)]
    schema = "run string, margin double, label int"
    curves = fit_isotonic_curves(create_small_dataframe(spark, examples, schema), "run")
    scores = [("a", -1.7e308), ("a", 0.0), ("a", 1.7e308), ("b", 0.0)]
    actual_df = calibrate(
        create_small_dataframe(spark, scores, "run string, margin double"),
        curves,
        "run",
    )
    assert [row.calibrated_probability for row in sorted(actual_df.collect())] == [
        0,
        0.5,
        1,
        None,
    ]


def walk(tree, x, labels, gains, node_no=1):
    """Return the sum of squared errors, accumulating split gains per feature in `gains`."""
    split = tree[node_no].split
    if not split:
        return ((labels - tree[node_no].prediction) ** 2).sum()
    left_mask = x[:, split.feature] <= split.threshold
    gains[split.feature] += brute_force.sse(labels) - brute_force.split_sse(
        labels, left_mask
    )
    children = enumerate((left_mask, ~left_mask), start=2 * node_no)
    return sum(
        walk(tree, x[mask], labels[mask], gains, child_no)
        for child_no, mask in children
    )


def test_feature_importance_matches_all_pairs_brute_force(spark, tmp_path):
    input_tables = tables.make_edge_case_tables()
    data_dir = tables.write_tables(
        tmp_path, **input_tables | {"trips": input_tables["trips"][:200]}
    )
    examples_df = trips.build_tree_examples(read_table(spark, data_dir, "trips"))
    x, labels = np.hsplit(
        brute_force.matrix(examples_df, [*TREE_FEATURES, "label"]), [10]
    )
    forest = load_trees(spark, data_dir)
    labels = labels.ravel()
    expected = {}
    for tree_no, name in enumerate(forest.names):
        tree = {
            node_no: node
            for node_no, node_tree_no, node in forest.places
            if node_tree_no == tree_no
        }
        for feature in range(10):
            expected[name, feature] = (0, None, None)
            if tree:
                gains = np.zeros(10)
                permuted_x = np.repeat(x, len(x), axis=0)
                rmse = (walk(tree, x, labels, gains) / len(x)) ** 0.5
                permuted_x[:, feature] = np.tile(x[:, feature], len(x))
                permuted_sse = walk(
                    tree, permuted_x, np.repeat(labels, len(x)), np.zeros(10)
                )
                gain_share = gains[feature] / gains.sum() if gains.any() else 0
                expected[name, feature] = pytest.approx(
                    (gain_share, rmse, permuted_sse**0.5 / len(x))
                )
    rows = tree_feature_importance(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


@pytest.mark.parametrize("query", [fraud_score_calibration, tree_feature_importance])
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
