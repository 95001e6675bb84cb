"""Tests that all join strategies return the same rows and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id

from fitmill.operators import categories, joins
from fitmill.operators.joins import LookupTable, join_many_to_one
from tests.compare import assert_same_rows


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Simulate large inputs: disable broadcast joins and lower the hot key threshold to 100 rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(categories, "FEW_CATEGORIES", 2)
    configure("autoBroadcastJoinThreshold", -1)
    configure("adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 > 0 THEN id END AS key"
    df = spark.range(8000, numPartitions=8).selectExpr("id", key_expr)
    return df, spark.range(7000).selectExpr("id AS key", "id * 2 AS payload")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_plain_join_and_spreads_hot_key(skewed, how):
    df, lookup_df = skewed
    joined_df = join_many_to_one(df, lookup_df, "key", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("payload")).collect()
    )
    assert max(count for _, count in partition_counts) < 1000


def test_lookup_is_broadcast_only_within_size_threshold(skewed, monkeypatch):
    df, lookup_df = skewed
    lookup = LookupTable.of(lookup_df.withColumn("note", repeat(lit("x"), 1000)), "key")
    assert lookup.n_bytes > 7000 * 1000

    def is_broadcast():
        return (
            "broadcast"
            in lookup.attach_to(df)._jdf.queryExecution().analyzed().toString()
        )

    assert is_broadcast()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", lookup.n_bytes - 1)
    assert not is_broadcast()


def test_group_totals_match_window_aggregate_and_spread_hot_key(spark, configure):
    configure("adaptive.enabled", False)
    configure("autoBroadcastJoinThreshold", -1)
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    totals_df = joins.with_group_totals(df, ["key"], ["id"], first=F.min("id"))
    assert_same_rows(
        totals_df, df.selectExpr("*", "min(id) OVER (PARTITION BY key) AS first")
    )
    partition_counts = totals_df.groupBy(spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 1000


def test_key_range_filter_excludes_largest_gaps(spark):
    df = spark.range(-50_000, 50_000)
    keys_df = df.where("id IN (-40000, 7, 1000) OR id BETWEEN 30000 AND 30099")
    assert df.where(joins.build_key_range_filter(keys_df, "id")).count() == 103
    assert (
        df.where(joins.build_key_range_filter(keys_df, "id", max_ranges=3)).count()
        == 1095
    )
    assert df.where(joins.build_key_range_filter(keys_df.limit(0), "id")).isEmpty()
