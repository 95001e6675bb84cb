"""Train squared-error regression trees level by level.

The splittable nodes of all trees share each pass over the data, so the number of passes depends
only on the depth, and the input rows are never shuffled. Empty training data yields an empty tree.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fitmill.errors import InputError
from fitmill.operators.frames import MAX_CATALOG_ROWS
from fitmill.operators.trees.forest import Forest, NodeLocation, with_feature_vector
from fitmill.operators.trees.histograms import (
    build_equal_width_histogram,
    compute_feature_ranges,
    build_fixed_cut_histogram,
    compute_quantile_cuts,
)
from fitmill.operators.trees.model import ROOT, Node, Tree, get_node_depth
from fitmill.operators.trees.splits import SplitCandidate, find_best_splits
from fitmill.workspace import cached

# Maximum number of node histograms per pass, which bounds the data collected to the driver.
NODES_PER_PASS = 4096

# Levels up to this depth use the same number of traversal steps, so they reuse compiled code.
_MIN_TRAVERSAL_STEPS = 5

_NODE_STATISTICS = (
    "avg(label) prediction",
    "count(*) n_rows",
    "var_pop(label) * count(*) sse",
)


@dataclass(frozen=True)
class TreeLimits:
    """Hyperparameters: maximum depth (root is 0), bins per feature and minimum rows per child."""

    max_depth: int
    num_bins: int
    min_samples: int

    def __post_init__(self) -> None:
        if self.max_depth < 0 or self.num_bins < 2 or self.min_samples < 1:
            raise ValueError(
                f"need max_depth >= 0, num_bins >= 2 and min_samples >= 1: {self}"
            )

    def allow_split(self, location: NodeLocation) -> bool:
        has_enough_rows = location.node.n_rows >= 2 * self.min_samples
        return has_enough_rows and get_node_depth(location.node_no) < self.max_depth


EQUAL_WIDTH_PARAMS = TreeLimits(max_depth=5, num_bins=16, min_samples=400)
QUANTILE_PARAMS = TreeLimits(max_depth=5, num_bins=32, min_samples=1)

# Takes rows whose `node` is an index into a list of leaves and returns the best split per index.
SplitFinder = Callable[[DataFrame, Sequence[NodeLocation]], dict[int, SplitCandidate]]


def make_equal_width_split_finder(
    n_features: int, limits: Sequence[TreeLimits]
) -> SplitFinder:
    """Create a split finder using per-node equal-width bins. `limits` has one entry per tree."""

    def find_splits(
        routed_df: DataFrame, leaves: Sequence[NodeLocation]
    ) -> dict[int, SplitCandidate]:
        leaf_params = [limits[leaf.tree_no] for leaf in leaves]
        histogram = build_equal_width_histogram(
            routed_df, n_features, [params.num_bins for params in leaf_params]
        )
        return find_best_splits(
            histogram, [params.min_samples for params in leaf_params]
        )

    return find_splits


def find_leaf_splits(
    root_df: DataFrame,
    forest: Forest,
    leaves: Sequence[NodeLocation],
    find_splits: SplitFinder,
) -> Iterator[tuple[NodeLocation, SplitCandidate]]:
    """Yield each splittable leaf with its best split. Each row's `slot` must point to a root."""
    for batch in batched(leaves, NODES_PER_PASS):
        for leaf_index, candidate in find_splits(
            forest.route(root_df, batch), batch
        ).items():
            yield batch[leaf_index], candidate


def _grow_trees(
    root_df: DataFrame,
    roots: Sequence[Node],
    limits: Sequence[TreeLimits],
    find_splits: SplitFinder,
) -> list[Tree]:
    """Grow each tree k from `roots[k]`, subject to `limits[k]`, on the rows whose `slot` is k."""
    trees = [{ROOT: root} if root.n_rows else {} for root in roots]
    max_depth = max(params.max_depth for params in limits)
    for depth in range(max_depth):
        forest = Forest(trees, min_steps=min(max_depth - 1, _MIN_TRAVERSAL_STEPS))
        frontier = [
            location
            for location in forest.places
            if get_node_depth(location.node_no) == depth
        ]
        splittable = [
            leaf for leaf in frontier if limits[leaf.tree_no].allow_split(leaf)
        ]
        for (node_no, tree_no, node), candidate in find_leaf_splits(
            root_df, forest, splittable, find_splits
        ):
            trees[tree_no] |= {
                node_no: replace(node, split=candidate.split),
                2 * node_no: candidate.left,
                2 * node_no + 1: candidate.right,
            }
    return trees


def _select_training_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return with_feature_vector(df, features).select("x", "label")


def _root(examples: DataFrame) -> Node:
    return Node(*examples.selectExpr(*_NODE_STATISTICS).first())


def fit_equal_width_trees(
    df: DataFrame, features: Sequence[str], limits: Sequence[TreeLimits]
) -> list[Tree]:
    """Fit one equal-width tree per entry of `limits`. The features and `label` must be finite."""
    with cached(_select_training_columns(df, features)) as examples:
        roots = [_root(examples)] * len(limits)
        root_df = Forest([{ROOT: root} for root in roots]).enter_all(examples)
        return _grow_trees(
            root_df, roots, limits, make_equal_width_split_finder(len(features), limits)
        )


def fit_equal_width_tree(
    df: DataFrame, features: Sequence[str], limits: TreeLimits = EQUAL_WIDTH_PARAMS
) -> Tree:
    """Fit a tree with candidate thresholds spaced evenly over each node's feature ranges."""
    return fit_equal_width_trees(df, features, [limits])[0]


def fit_quantile_tree(
    df: DataFrame,
    features: Sequence[str],
    categorical: Collection[str] = (),
    limits: TreeLimits = QUANTILE_PARAMS,
) -> Tree:
    """Fit a tree with candidate thresholds computed once from the quantiles of each feature.

    Categorical features must be encoded as zero-based indices and are treated as unordered.
    `DecisionTreeRegressor` is not used because it rejects more categories than bins, and takes its
    thresholds from a sample that depends on partitioning.
    """
    categorical_indices = [features.index(name) for name in categorical]
    continuous_indices = [
        i for i in range(len(features)) if i not in categorical_indices
    ]
    n_cuts = limits.num_bins - 1
    with cached(_select_training_columns(df, features)) as examples:
        root_df = examples.withColumn("slot", lit(0))
        summary_df = compute_feature_ranges(
            root_df, "slot", len(features), *map(expr, _NODE_STATISTICS)
        )
        if (summary := summary_df.first()) is None:
            return {}
        _, lo, hi, *statistics = summary
        for i in categorical_indices:
            if hi[i] >= MAX_CATALOG_ROWS:
                raise InputError(
                    f"{features[i]} has more categories than a model can list"
                )
        root = Node(*statistics)
        extents = [(i, lo[i], hi[i], root.n_rows) for i in continuous_indices]
        quantiles = compute_quantile_cuts(
            examples, continuous_indices, limits.num_bins, extents
        )
        # The minimum is kept as a cut point only when duplicate quantiles leave room for it.
        cuts = [
            sorted(set(quantiles.get(i, [])))[-n_cuts:] for i in range(len(features))
        ]

        def find_splits(
            routed_df: DataFrame, leaves: Sequence[NodeLocation]
        ) -> dict[int, SplitCandidate]:
            means = [leaf.node.prediction for leaf in leaves]
            histogram = build_fixed_cut_histogram(
                routed_df, cuts, means, categorical_indices, limits.min_samples
            )
            return find_best_splits(histogram, [limits.min_samples] * len(leaves))

        return _grow_trees(root_df, [root], [limits], find_splits)[0]
