"""Tests of running totals and order statistics against plain window functions and sorting."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from fitmill.operators.frames import create_small_dataframe
from fitmill.operators.ranking import (
    with_running_totals,
    values_at_ranks,
    with_row_index,
)
from tests.compare import assert_same_rows


@pytest.fixture
def many_slices(configure):
    configure("adaptive.coalescePartitions.enabled", False)


@pytest.mark.usefixtures("many_slices")
def test_running_totals_match_window_sums(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 50, 7) run", "id % 11 size"
    )
    window = Window.partitionBy("run")
    expected_df = df.select(
        "id",
        F.sum("size").over(window.orderBy(desc("id"))).alias("sum"),
        F.sum("size").over(window).alias("sum_total"),
    )
    totals_df = with_running_totals(df, ["run"], [desc("id")], {"sum": col("size")})
    assert_same_rows(totals_df.select(expected_df.columns), expected_df)


@pytest.mark.usefixtures("many_slices")
def test_row_index_is_zero_based_and_contiguous(spark):
    indexed_df = with_row_index(spark.range(500), [desc("id")], "position")
    assert dict(indexed_df.collect()) == {row_id: 499 - row_id for row_id in range(500)}


def _sample_ranks(sizes):
    return {series_id: [*range(1, size, 37), size] for series_id, size in sizes.items()}


def _create_series_df(spark, series, value_type):
    rows = [
        (series_id, value)
        for series_id, values in enumerate(series)
        for value in values
    ]
    return create_small_dataframe(spark, rows, f"series int, value {value_type}")


def test_ranks_are_exact_for_extreme_tied_and_adjacent_doubles(spark):
    rng = random.Random(3)
    series = [
        [rng.gauss(0, 1) for _ in range(2000)] + [1.7e308, -1.7e308, 1e150],
        [0.0] * 500 + [-0.0] * 100 + [5e-324 * step for step in range(300)],
        [1 + step * 2**-52 for step in range(400)],
        [4.5],
    ]
    actual = values_at_ranks(_create_series_df(spark, series, "double"), _sample_ranks)
    ranks = _sample_ranks(dict(enumerate(map(len, series))))
    assert actual == {
        i: [sorted(series[i])[rank - 1] for rank in ranks[i]] for i in ranks
    }


def test_ranks_are_exact_for_integers_beyond_double_precision(spark):
    values = [-(2**63), *range(2**62, 2**62 + 300), 2**63 - 1]
    actual = values_at_ranks(
        _create_series_df(spark, [values], "bigint"), _sample_ranks
    )
    assert actual == {
        0: [values[rank - 1] for rank in _sample_ranks({0: len(values)})[0]]
    }


def test_precomputed_extents_give_same_values_and_skip_a_scan(spark):
    df = _create_series_df(spark, [range(100), range(7)], "bigint")
    extents = [(0, 0, 99, 100)]
    assert values_at_ranks(df, _sample_ranks, extents=extents) == {
        0: values_at_ranks(df, _sample_ranks)[0]
    }
    unreadable_df = spark.range(1).selectExpr(
        "0 AS series", "bigint(raise_error('read')) AS value"
    )
    assert values_at_ranks(unreadable_df, lambda _: {0: [1, 100]}, extents=extents) == {
        0: [0, 99]
    }
