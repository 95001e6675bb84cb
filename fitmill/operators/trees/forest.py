"""Route rows through one or more decision trees.

All nodes are stored in flat arrays, and a row's `slot` is the index of its current node. Each level
is one projection, so traversal needs no join, and the generated code grows with the tree depth but
not with the node count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from fitmill.errors import InputError, TrainingDataError
from fitmill.functions.sqltext import constant, to_double_array
from fitmill.operators.frames import MAX_CATALOG_ROWS, with_columns_once
from fitmill.operators.trees.model import Node, Split, Tree, get_node_depth

_SPLIT_SCHEMA = "struct<feature: int, threshold: double, categories: array<double>, left: int, right: int>"


class NodeLocation(NamedTuple):
    """A node and its location in the forest."""

    node_no: int
    tree_no: int
    node: Node


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `x`, the feature array indexed by `Split.feature`."""
    return df.withColumn("x", to_double_array(features))


class Forest:
    """Trees flattened for traversal. Their roots occupy the first slots, in order.

    Traversal takes at least `min_steps` steps. With a fixed step count, every level of a growing
    tree runs the same generated code, which the JVM has to compile only once.
    """

    def __init__(self, trees: Sequence[Tree], min_steps: int = 0) -> None:
        self.n_roots = sum(1 for tree in trees if tree)
        self.places = sorted(
            NodeLocation(node_no, tree_no, node)
            for tree_no, tree in enumerate(trees)
            for node_no, node in tree.items()
        )
        self.n_steps = (
            max(min_steps, get_node_depth(self.places[-1].node_no))
            if self.places
            else 0
        )
        if len(self.places) > MAX_CATALOG_ROWS:
            raise InputError(
                f"the trees have over {MAX_CATALOG_ROWS:,} nodes; lower their depth"
            )

    def at_slot(
        self, get_value: Callable[[NodeLocation], Any], data_type: str
    ) -> Column:
        """Return a column that looks up `get_value` for the node at each row's `slot`."""
        return constant([get_value(location) for location in self.places], data_type)[
            col("slot")
        ]

    def enter_all(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per non-empty tree, with `slot` set to that tree's root."""
        return df.withColumn(
            "slot", explode(constant(list(range(self.n_roots)), "int"))
        )

    def descend(self, df: DataFrame) -> DataFrame:
        """Advance each row's `slot` from a root to the leaf selected by `x`. NaN goes right."""
        if not self.n_steps:
            return df
        split_sql = "forks[slot]"
        value_sql = "x[forks[slot].feature]"
        goes_left = f"{value_sql} <= {split_sql}.threshold"
        splits = self._forks()
        if any(split["categories"] for split in splits):
            goes_left += f" OR array_contains({split_sql}.categories, {value_sql})"
        child_slot = expr(f"if({goes_left}, {split_sql}.left, {split_sql}.right)")
        df = df.withColumn("forks", constant(splits, _SPLIT_SCHEMA))
        for _ in range(self.n_steps - 1):
            df = df.withColumn("slot", child_slot)
        # Block predicate pushdown: a pushed filter would grow exponentially with the step count.
        return with_columns_once(df, {"slot": child_slot}).drop("forks")

    def route(self, df: DataFrame, leaves: Sequence[NodeLocation]) -> DataFrame:
        """Keep the rows that reach one of `leaves`, adding its index in `leaves` as `node`."""
        leaf_indices = {leaf: i for i, leaf in enumerate(leaves)}
        leaf_index = self.at_slot(leaf_indices.get, "int")
        return self.descend(df).withColumn("node", leaf_index).where("node IS NOT NULL")

    def walk(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and tree, with the details of the leaf selected by `x`."""
        return self.describe(self.descend(self.enter_all(df)))

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the `tree_no`, `node_no` and `prediction` of the node at each row's `slot`."""
        return df.withColumns(
            {
                "tree_no": self.at_slot(lambda location: location.tree_no, "int"),
                "node_no": self.at_slot(lambda location: location.node_no, "bigint"),
                "prediction": self.at_slot(
                    lambda location: location.node.prediction, "double"
                ),
            }
        )

    def _forks(self) -> list[dict[str, Any]]:
        """Return the split rule and child slots for each slot. A leaf points to itself."""
        slots = {
            (location.tree_no, location.node_no): slot
            for slot, location in enumerate(self.places)
        }
        splits = []
        for slot, (node_no, tree_no, node) in enumerate(self.places):
            split = node.split or Split(feature=0)
            left = slots[tree_no, 2 * node_no] if node.split else slot
            right = slots[tree_no, 2 * node_no + 1] if node.split else slot
            # A NaN threshold must send every row right, but Spark orders NaN above every number.
            has_nan_threshold = split.threshold is not None and math.isnan(
                split.threshold
            )
            splits.append(
                {
                    "feature": split.feature,
                    "threshold": split.threshold,
                    "categories": split.left_categories,
                    "left": right if has_nan_threshold else left,
                    "right": right,
                }
            )
        return splits


class NamedForest(Forest):
    """A forest of stored trees whose `describe` also adds `tree_name`."""

    def __init__(self, trees: Mapping[str, Tree]) -> None:
        super().__init__(list(trees.values()))
        self.names = list(trees)

    def describe(self, df: DataFrame) -> DataFrame:
        tree_name = constant(self.names, "string")[col("tree_no")]
        return super().describe(df).withColumn("tree_name", tree_name)


def predict(
    df: DataFrame, features: Sequence[str], tree: Tree, output_col: str = "prediction"
) -> DataFrame:
    """Add the prediction of the leaf that each row reaches."""
    if not tree:
        raise TrainingDataError("the tree cannot predict, as it had no training rows")
    forest = Forest([tree])
    routed_df = forest.descend(
        with_feature_vector(df, features).withColumn("slot", lit(0))
    )
    prediction = forest.at_slot(lambda location: location.node.prediction, "double")
    return routed_df.withColumn(output_col, prediction).drop("x", "slot")
