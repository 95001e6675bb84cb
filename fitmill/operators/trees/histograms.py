"""Aggregate training rows into per-node histograms for scoring candidate splits.

Routed rows have a zero-based `node` index, a feature vector `x` and a `label`. Rows are aggregated
map-side by (node, feature, bin) before the shuffle, so a node that holds most of the data causes no
skew. The result size does not grow with the row count.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fitmill.functions.sqltext import constant
from fitmill.operators.ranking import Extent, values_at_ranks

# Maximum rank error of a cut point, as a fraction of the row count. Quartiles are exact.
_QUANTILE_RELATIVE_ERROR = 0.001


class Histogram(NamedTuple):
    """Split thresholds and label statistics per node, feature and bin.

    `thresholds[node, feature, bin]` is the lowest threshold that sends the bin's rows left.

    `moments` has an extra axis with each bin's row count, label sum and sum of squares. Labels are
    centred on `centres[node]`, an integer near their mean, which avoids catastrophic cancellation
    in the sums of squares and keeps sums of integer labels exact.

    A categorical feature has two bins; `categories[node, feature]` lists the first bin's values.
    """

    thresholds: np.ndarray
    moments: np.ndarray
    centres: np.ndarray
    categories: Mapping[tuple[int, int], tuple[int, ...]]


class _SparseBins(NamedTuple):
    """The non-empty bins and their moments."""

    node: np.ndarray
    feature: np.ndarray
    bin_no: np.ndarray
    moments: np.ndarray


def compute_feature_ranges(
    df: DataFrame, by: str, n_features: int, *aggregates: Column
) -> DataFrame:
    """Compute each feature's minimum and maximum per group, as the arrays `lo` and `hi`."""
    lo, hi = (
        ", ".join(f"{agg}(x[{i}])" for i in range(n_features)) for agg in ("min", "max")
    )
    return df.groupBy(by).agg(
        expr(f"array({lo}) lo"), expr(f"array({hi}) hi"), *aggregates
    )


def _explode_features(
    routed_df: DataFrame, centres: np.ndarray, **lookups: np.ndarray
) -> DataFrame:
    """Explode `x` into one row per feature `value`.

    Each row includes the centred label as `offset`, and the flattened `lookups` arrays.
    """
    arrays = {"centres": centres, **lookups}
    literals = {
        name: constant(array.ravel().tolist(), "double")
        for name, array in arrays.items()
    }
    return (
        routed_df.withColumns(literals)
        .selectExpr("*", "label - centres[node] AS offset")
        .selectExpr("node", "offset", *lookups, "posexplode(x) AS (feature, value)")
    )


def _collect_bins(binned_df: DataFrame) -> _SparseBins:
    moments_df = binned_df.groupBy("node", "feature", "bin").agg(
        expr("count(*)"), expr("sum(offset)"), expr("sum(offset * offset)")
    )
    node, feature, bin_no, *sums = (
        column.to_numpy() for column in moments_df.toArrow().columns
    )
    return _SparseBins(node, feature, bin_no.copy(), np.column_stack(sums))


def _build_histogram(
    bins: _SparseBins, thresholds: np.ndarray, centres: np.ndarray
) -> Histogram:
    node, feature, bin_no, sums = bins
    # Adjacent thresholds can be equal; merge their rows into the first such bin.
    feature_thresholds = thresholds[node, feature]
    bin_no = (feature_thresholds < thresholds[node, feature, bin_no, None]).sum(axis=1)
    moments = np.zeros((*thresholds.shape, 3))
    np.add.at(moments, (node, feature, bin_no), sums)
    return Histogram(thresholds, moments, centres, {})


def equal_width_bin_sql(num_bins: int) -> tuple[str, str]:
    """Return SQL expressions that assign `value` to a `bin` of width `step`, counting from `start`.

    Rounding error in the division could put a value equal to a threshold in the wrong bin, so the
    division only finds the nearest threshold, and a direct comparison with it selects the bin.
    """
    return (
        "if(step > 0, rint((value - start) / step), 0) AS k",
        f"int(least(greatest(k - int(value <= start + step * k), 0), {num_bins - 1})) AS bin",
    )


def build_equal_width_histogram(
    routed_df: DataFrame, n_features: int, num_bins: Sequence[int]
) -> Histogram:
    """Build `num_bins[node]` equal-width bins over each node's feature ranges, in two passes."""
    lo, hi = np.zeros((2, len(num_bins), n_features, 1))
    centres = np.zeros(len(num_bins))
    for row in compute_feature_ranges(
        routed_df, "node", n_features, expr("rint(avg(label)) c")
    ).collect():
        lo[row.node, :, 0], hi[row.node, :, 0], centres[row.node] = (
            row.lo,
            row.hi,
            row.c,
        )
    bins_per_node = np.reshape(num_bins, (-1, 1, 1))
    k = np.arange(1, max(num_bins) + 1)
    with np.errstate(over="ignore"):
        bin_widths = np.nan_to_num((hi - lo) / bins_per_node, posinf=0.0)
    thresholds = np.where(k < bins_per_node, lo + bin_widths * k, hi)
    binned_df = _explode_features(
        routed_df, centres, starts=lo, steps=bin_widths
    ).selectExpr(
        "node",
        "feature",
        "offset",
        f"starts[node * {n_features} + feature] AS start",
        f"steps[node * {n_features} + feature] AS step",
        *equal_width_bin_sql(len(k)),
    )
    return _build_histogram(_collect_bins(binned_df), thresholds, centres)


def compute_quantile_cuts(
    examples: DataFrame,
    feature_indices: Collection[int],
    num_bins: int,
    extents: Sequence[Extent] | None = None,
) -> dict[int, list[float]]:
    """Return observed values near the quantiles k / num_bins, 0 <= k < num_bins, per feature."""
    values_df = examples.selectExpr("posexplode(x) AS (series, value)")

    def get_ranks(counts: dict[int, int]) -> dict[int, list[int]]:
        return {
            feature: [max(1, math.ceil(count * k / num_bins)) for k in range(num_bins)]
            for feature, count in counts.items()
            if feature in feature_indices
        }

    def get_tolerance(rank: int, count: int) -> float:
        is_quartile = rank in (
            math.ceil(count * quartile / 4) for quartile in (1, 2, 3)
        )
        return 0.0 if is_quartile else _QUANTILE_RELATIVE_ERROR * count

    return values_at_ranks(values_df, get_ranks, get_tolerance, extents)


def _find_best_categorical_split(
    categories: np.ndarray, moments: np.ndarray, min_samples: int
) -> np.ndarray:
    """Return a mask of the left categories: the best prefix in mean label order (Fisher, 1958)."""
    order = np.lexsort((categories, moments[:, 1] / moments[:, 0]))
    n_left, sum_left = moments[order, :2].cumsum(axis=0).T
    n_right = n_left[-1] - n_left
    sum_right = sum_left[-1] - sum_left
    gains = (
        n_left * n_right * (sum_left / n_left - sum_right / np.maximum(n_right, 1)) ** 2
    )
    last_left = np.where(np.minimum(n_left, n_right) >= min_samples, gains, 0).argmax()
    return order.argsort() <= last_left


def build_fixed_cut_histogram(
    routed_df: DataFrame,
    cuts: Sequence[Sequence[float]],
    means: Sequence[float],
    categorical_indices: Collection[int] = (),
    min_samples: int = 1,
) -> Histogram:
    """Bin each feature by binary search in its ascending `cuts`. The last bin's threshold is inf.

    Categorical features are aggregated by category instead, regardless of cardinality. Each node
    then gets the best split of the categories that leaves at least `min_samples` rows on each side.
    """
    cuts = [
        [0.0] if i in categorical_indices else edges for i, edges in enumerate(cuts)
    ]
    n_steps = max(len(edges) for edges in cuts).bit_length()
    width = 2**n_steps
    padded_cuts = np.array(
        [[*edges, *[math.inf] * (width - len(edges))] for edges in cuts]
    )
    search_exprs = [f"feature * {width} AS at_{n_steps}"]
    for step in reversed(range(n_steps)):
        index, stride = f"at_{step + 1}", 2**step
        search_exprs.append(
            f"{index} + if(value > cuts[{index} + {stride - 1}], {stride}, 0) AS at_{step}"
        )
    centres = np.rint(means)
    is_categorical = f"feature IN ({', '.join(map(str, [-1, *categorical_indices]))})"
    bin_sql = f"if({is_categorical}, int(value), at_0 & {width - 1}) AS bin"
    values_df = _explode_features(routed_df, centres, cuts=padded_cuts)
    bins = _collect_bins(
        values_df.selectExpr("node", "feature", "offset", *search_exprs, bin_sql)
    )
    left_categories = {}
    for node, feature in product(range(len(means)), categorical_indices):
        mask = (bins.node == node) & (bins.feature == feature)
        goes_left = _find_best_categorical_split(
            bins.bin_no[mask], bins.moments[mask], min_samples
        )
        left_categories[node, feature] = tuple(
            sorted(bins.bin_no[mask][goes_left].tolist())
        )
        bins.bin_no[mask] = ~goes_left
    thresholds = np.broadcast_to(padded_cuts, (len(means), *padded_cuts.shape))
    return _build_histogram(bins, thresholds, centres)._replace(
        categories=left_categories
    )
