"""Running totals and order statistics over groups too large for one task.

A window over a whole run, class or table would send it through a single task. These operators
return the same results while each task processes only a slice (a contiguous range) of the data.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
)

from fitmill.functions.sqltext import constant, identifier
from fitmill.operators.frames import (
    with_columns_once,
    shuffle_partitions,
    create_small_dataframe,
)
from fitmill.workspace import stage

# (series ID, min value, max value, row count)
type Extent = tuple[int, float, float, int]

SLICE_COLUMN = "slice_no"

# Slices are hash partitioned, so the load is balanced only with many more slices than tasks.
_SLICES_PER_TASK = 8
_MIN_SLICES = 256

# Total buckets per pass of `values_at_ranks`, divided among its brackets.
_BUCKETS_PER_PASS = 16_384
_MIN_BUCKETS_PER_BRACKET = 64


def slice_bounds(df: DataFrame, column: str) -> list[float]:
    """Return sorted approximate quantiles that split a finite column into similar-sized slices."""
    n_slices = max(_MIN_SLICES, _SLICES_PER_TASK * shuffle_partitions(df))
    probabilities = constant([i / n_slices for i in range(1, n_slices)], "double")
    quantiles = df.select(
        percentile_approx(column, probabilities, 2 * n_slices)
    ).first()[0]
    return sorted(set(quantiles or []))


def with_slice(df: DataFrame, column: str, bounds: Sequence[float]) -> DataFrame:
    """Add `SLICE_COLUMN`, the number of bounds below the value, using an unrolled binary search."""
    df = df.withColumns(
        {SLICE_COLUMN: lit(0), "bounds": constant(list(bounds), "double")}
    )
    for bit in reversed(range(len(bounds).bit_length())):
        probe = f"{SLICE_COLUMN} + {2**bit}"
        step_sql = f"if(get(bounds, {probe} - 1) < {identifier(column)}, {probe}, {SLICE_COLUMN})"
        df = df.withColumn(SLICE_COLUMN, expr(step_sql))
    # Block predicate pushdown: a pushed filter would grow exponentially with the number of steps.
    return with_columns_once(df.drop("bounds"), {SLICE_COLUMN: col(SLICE_COLUMN)})


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the running total of each amount within each group, sorted by `order_by`.

    An amount named `x` produces the columns `x`, its cumulative sum including the current row, and
    `x_total`, its group total. `order_by` must have no ties within a group, and `by` no nulls.
    """
    # Range boundaries differ between evaluations, so materialize the rows before reading twice.
    sliced_df = df.repartitionByRange(*by, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return with_presliced_running_totals(stage(sliced_df), by, order_by, amounts)


def with_presliced_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add running totals as in `with_running_totals`, using an existing `SLICE_COLUMN`.

    `SLICE_COLUMN` must be non-decreasing when the rows are sorted by `order_by`.
    """
    sliced_df = df.withColumns(dict(amounts))
    # This window spans a whole group, but holds only one aggregated row per slice.
    slices_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    group_window = slices_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*by, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *by,
            SLICE_COLUMN,
            *(
                (F.sum(name).over(slices_window) - col(name)).alias(f"{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.join(offsets_df, [*by, SLICE_COLUMN])
        .withColumns(
            {
                name: F.sum(name).over(running_window) + col(f"{name}_before")
                for name in amounts
            }
        )
        .drop(SLICE_COLUMN, *(f"{name}_before" for name in amounts))
    )


def with_row_index(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a zero-based global row index sorted by `order_by`, which must have no ties."""
    numbered_df = with_running_totals(df, [], order_by, {name: lit(1)})
    return numbered_df.withColumn(name, col(name) - 1).drop(f"{name}_total")


class _Bracket(NamedTuple):
    """The value range [`lo`, `hi`] of a series, covering the ranks `first` to `last`."""

    series: int
    lo: float
    hi: float
    first: int
    last: int

    def value_at(self, rank: int, tolerance: float) -> float | None:
        if self.lo == self.hi or self.last - rank <= tolerance:
            return self.hi
        return self.lo if rank - self.first <= tolerance else None


def _subdivide_brackets(
    df: DataFrame, brackets: list[_Bracket]
) -> dict[_Bracket, list[_Bracket]]:
    """Split each bracket into equal-width buckets in one pass over the data.

    There is at most one bracket per requested rank, so the number of brackets and buckets does not
    grow with the data.
    """
    value_type = df.schema["value"].dataType.simpleString()
    bounds_df = create_small_dataframe(
        df.sparkSession,
        [
            (i, series, lo, hi, hi - lo > 2**62)
            for i, (series, lo, hi, *_) in enumerate(brackets)
        ],
        f"bracket int, series int, lo {value_type}, hi {value_type}, is_vast boolean",
    ).withColumn(
        "n_cells",
        lit(max(_BUCKETS_PER_PASS // len(brackets), _MIN_BUCKETS_PER_BRACKET)),
    )
    # Halving the operands avoids overflow but loses precision, so do it only for very wide ranges.
    fraction_sql = "if(is_vast, (value / 2 - lo / 2) / (hi / 2 - lo / 2), (value - lo) / (hi - lo))"
    buckets_df = (
        df.join(broadcast(bounds_df), "series")
        .where("value >= lo AND value <= hi")
        .groupBy("bracket", expr(f"int({fraction_sql} * n_cells)"))
        .agg(expr("min(value) AS lo"), expr("max(value) AS hi"), expr("count(*) AS n"))
        .select("bracket", "lo", "hi", "n")
    )
    bucket_rows = sorted(zip(*buckets_df.toArrow().to_pydict().values(), strict=True))
    sub_brackets = {bracket: [] for bracket in brackets}
    for bracket_index, buckets in groupby(bucket_rows, key=lambda row: row[0]):
        parent = brackets[bracket_index]
        first = parent.first
        for _, lo, hi, count in buckets:
            sub_brackets[parent].append(
                _Bracket(parent.series, lo, hi, first, first + count - 1)
            )
            first += count
    return sub_brackets


def values_at_ranks(
    df: DataFrame,
    get_ranks: Callable[[dict[int, int]], Mapping[int, Sequence[int]]],
    get_tolerance: Callable[[int, int], float] = lambda rank, count: 0.0,
    extents: Sequence[Extent] | None = None,
) -> dict[int, list[float]]:
    """Find the k-th smallest values of a few large series without sorting or shuffling them.

    `df` has the columns `series`, a feature or class index, and `value`, a finite number.
    `get_ranks` takes the row count of each series and returns the one-based ranks to look up.
    Each result is an observed value within `get_tolerance(rank, count)` positions of its rank.
    Passing precomputed `extents` saves one pass over the data.

    Each pass counts values in a fixed number of buckets and keeps those with a requested rank.
    Counts can be merged in any order, so unlike a quantile sketch the result never depends on how
    the input is partitioned.
    """
    if extents is None:
        aggregates = (F.min("value"), F.max("value"), F.count("*"))
        extents = df.groupBy("series").agg(*aggregates).collect()
    full_ranges = {
        series: _Bracket(series, lo, hi, 1, count) for series, lo, hi, count in extents
    }
    requested = get_ranks(
        {series: bracket.last for series, bracket in full_ranges.items()}
    )
    brackets = {
        (series, rank): full_ranges[series]
        for series in requested
        for rank in requested[series]
    }

    def resolve(series: int, rank: int) -> float | None:
        return brackets[series, rank].value_at(
            rank, get_tolerance(rank, full_ranges[series].last)
        )

    while unresolved := [target for target in brackets if resolve(*target) is None]:
        sub_brackets = _subdivide_brackets(
            df, sorted({brackets[target] for target in unresolved})
        )
        for series, rank in unresolved:
            buckets = sub_brackets[brackets[series, rank]]
            brackets[series, rank] = next(
                bucket for bucket in buckets if rank <= bucket.last
            )
    return {
        series: [resolve(series, rank) for rank in ranks]
        for series, ranks in requested.items()
    }
