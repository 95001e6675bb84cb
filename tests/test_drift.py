"""Test feature drift detection with the population stability index (PSI)."""

import math

import pytest

from fitmill.operators.drift import population_stability


def test_psi_is_positive_only_for_drifted_features(spark):
    baseline_df = spark.range(100).selectExpr("id AS moving", "7 AS constant")
    daily_df = spark.range(200).selectExpr(
        "id div 100 day", "id % 100 + 25 * day moving", "7 constant"
    )
    psi_df = population_stability(
        daily_df, baseline_df, ["moving", "constant"], ["day"], n_bins=2
    )
    assert sorted(map(tuple, psi_df.collect())) == [
        (0, "constant", 100, 0),
        (0, "moving", 100, 0),
        (1, "constant", 100, 0),
        (1, "moving", 100, pytest.approx(math.log(3) / 4)),
    ]
