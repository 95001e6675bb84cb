"""Score candidate splits from a histogram and select the best split for each node."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fitmill.operators.trees.histograms import Histogram
from fitmill.operators.trees.model import Node, Split

# A split must reduce the squared error by more than this.
MIN_GAIN = 1e-9

# Relative tolerance for treating gains as tied, to allow for floating-point error.
TIE_TOLERANCE = 1e-12


class _ChildStats(NamedTuple):
    """Statistics for one child of the split after each bin, indexed by (node, feature, bin)."""

    n_rows: np.ndarray
    mean_offset: np.ndarray
    sse: np.ndarray


class SplitCandidate(NamedTuple):
    """A split with its two child leaves and its gain (the reduction in squared error)."""

    split: Split
    left: Node
    right: Node
    gain: float


def _compute_child_stats(moments: np.ndarray) -> _ChildStats:
    n_rows, total, sum_squares = np.moveaxis(moments, -1, 0)
    mean = total / np.maximum(n_rows, 1)
    return _ChildStats(n_rows, mean, np.maximum(sum_squares - total * mean, 0))


def _compute_left_right_stats(moments: np.ndarray) -> tuple[_ChildStats, _ChildStats]:
    """Compute left and right child statistics for every split from cumulative sums over bins."""
    left = moments.cumsum(axis=2)
    return _compute_child_stats(left), _compute_child_stats(left[:, :, -1:] - left)


def iter_candidate_splits(histogram: Histogram, node: int) -> Iterator[tuple]:
    """Yield (feature, k, threshold, n_left, n_right, impurity) for a node's non-constant features."""
    left, right = _compute_left_right_stats(histogram.moments)
    for feature, thresholds in enumerate(histogram.thresholds[node]):
        if thresholds[0] != thresholds[-1]:
            for k, threshold in enumerate(thresholds[:-1].tolist(), start=1):
                index = (node, feature, k - 1)
                impurity = float(left.sse[index] + right.sse[index])
                yield feature, k, threshold, int(left.n_rows[index]), int(
                    right.n_rows[index]
                ), impurity


def find_best_splits(
    histogram: Histogram, min_samples: Sequence[int]
) -> dict[int, SplitCandidate]:
    """Find each node's highest-gain split with at least `min_samples[node]` rows in each child.

    Ties are broken by lowest feature index, then lowest threshold. Nodes that no split improves
    are omitted.
    """
    left, right = _compute_left_right_stats(histogram.moments)
    weight = left.n_rows * right.n_rows / np.maximum(left.n_rows + right.n_rows, 1)
    has_min_samples = np.minimum(left.n_rows, right.n_rows) >= np.reshape(
        min_samples, (-1, 1, 1)
    )
    gains = np.where(
        has_min_samples, weight * (left.mean_offset - right.mean_offset) ** 2, 0
    )

    def build_child(stats: _ChildStats, index: tuple[int, int, int]) -> Node:
        prediction = histogram.centres[index[0]] + stats.mean_offset[index]
        return Node(
            float(prediction), int(stats.n_rows[index]), float(stats.sse[index])
        )

    def select_split(node: int) -> SplitCandidate:
        is_best = gains[node] >= gains[node].max() * (1 - TIE_TOLERANCE)
        feature, last_left_bin = np.argwhere(is_best)[0].tolist()
        index = (node, feature, last_left_bin)
        if categories := histogram.categories.get((node, feature)):
            split = Split(feature, left_categories=categories)
        else:
            split = Split(feature, float(histogram.thresholds[index]))
        return SplitCandidate(
            split,
            build_child(left, index),
            build_child(right, index),
            float(gains[index]),
        )

    return {
        node: select_split(node)
        for node in range(len(gains))
        if gains[node].max() > MIN_GAIN
    }
