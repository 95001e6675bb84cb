"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from fitmill.functions.sqltext import identifier
from fitmill.operators.frames import shuffle_partitions
from fitmill.workspace import stage

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# In-memory table size: each row's size as a string, plus hash table entry overhead.
_SIZE_BYTES_EXPR = "coalesce(sum(octet_length(string(struct(*))) + 64), 0) AS n_bytes"

# Minimum row count for a hot key. Only the most frequent hot keys are handled separately; any
# beyond that limit accounts for less than 0.1% of the rows.
HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100

_RANGE_BUCKETS = 4096
_SALT_COLUMN = "group_salt"


def _estimate_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Estimate the hot keys from a sample. This affects only the query plan, never the result."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts_df = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_keys_df = counts_df.where(col("count") >= HOT_KEY_ROWS * fraction).orderBy(
        desc("count")
    )
    return [row[key] for row in hot_keys_df.take(_MAX_HOT_KEYS)]


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table of any size that has at most one row per key.

    Rows with hot keys avoid the shuffle: their matching lookup rows, one per key, are broadcast.
    AQE skew join handling is not enough, as it skips joins that have an aggregation on one side
    or whose output partitioning is reused.
    """
    hot_keys = _estimate_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    is_hot = col(key).isin(hot_keys)
    non_skewed_df = df.where(~is_hot | isnull(key)).join(lookup_df, key, how)
    return non_skewed_df.unionByName(
        df.where(is_hot).join(broadcast(lookup_df.where(is_hot)), key, how)
    )


def build_key_range_filter(df: DataFrame, key: str, max_ranges: int = 32) -> Column:
    """Build a predicate of at most `max_ranges` ranges covering every integer `key` in `df`.

    Parquet skips row groups and pages outside these ranges. The largest gaps between keys are
    excluded, so a few outlier keys do not widen the scan to everything between them.
    """
    min_key, max_key = df.select(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = F.expr(
        f"{identifier(key)} div {(max_key - min_key) // _RANGE_BUCKETS + 1}"
    )
    bounds_df = df.groupBy(bucket.alias("cell")).agg(F.min(key), F.max(key)).dropna()
    starts, ends = zip(*sorted(bounds_df.drop("cell").collect()))
    indices_by_gap = sorted(
        range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
    )
    split_indices = [0, *sorted(indices_by_gap[: max_ranges - 1]), len(starts)]
    ranges = (
        col(key).between(starts[i], ends[j - 1]) for i, j in pairwise(split_indices)
    )
    return reduce(or_, ranges)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window but without moving a group to one partition.

    Rows are salted by `salt_cols`, and a group's aggregates are replicated only to the salts it
    contains. A rare key needs one copy, while a hot key is joined across all tasks. `df` is read
    twice, and rows with a null key are dropped.
    """
    salted_df = df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*salt_cols), shuffle_partitions(df))
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    totals_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    return salted_df.join(
        totals_df.withColumn(_SALT_COLUMN, explode(_SALT_COLUMN)), [*keys, _SALT_COLUMN]
    ).drop(_SALT_COLUMN)


@dataclass(frozen=True)
class LookupTable:
    """A typically small lookup table with one row per key, such as one row per file.

    Its size is measured rather than estimated, so it is broadcast only if it fits the limit.
    """

    rows: DataFrame
    key: str
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Materialize `df` and measure its size."""
        return cls.of_stored(stage(df), key)

    @classmethod
    def of_stored(cls, df: DataFrame, key: str) -> Self:
        """Measure a DataFrame that is already cached or written, and therefore cheap to re-read."""
        return cls(df, key, df.selectExpr(_SIZE_BYTES_EXPR).first().n_bytes)

    def where(self, condition: Column | str) -> Self:
        return type(self)(self.rows.where(condition), self.key, self.n_bytes)

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup's columns onto `df`, dropping unmatched rows by default."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(self.rows), self.key, how)
        return join_many_to_one(df, self.rows.hint("merge"), self.key, how)
