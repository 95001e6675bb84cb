"""Three decision tree models for trip duration, with the metadata needed to score new trips."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from fitmill.errors import InputError
from fitmill.layouts import (
    CONTINUOUS_FEATURES,
    INDEXED_FEATURES,
    TREE_FEATURES,
    TRIP_MEASURES,
)
from fitmill.operators import trips
from fitmill.operators.frames import create_small_dataframe
from fitmill.operators.trees.forest import Forest, NodeLocation, with_feature_vector
from fitmill.operators.trees.growth import (
    EQUAL_WIDTH_PARAMS,
    QUANTILE_PARAMS,
    TreeLimits,
    fit_equal_width_tree,
    fit_quantile_tree,
)
from fitmill.operators.trees.model import Tree, get_ancestor_at_depth, get_node_depth

# How each feature set encodes the flag string as a number.
FLAG_ENCODINGS = {
    INDEXED_FEATURES: "category",
    CONTINUOUS_FEATURES: "is_yes",
    TREE_FEATURES: "not_falsy",
}

_UNKNOWN_CATEGORY = -1.0


@dataclass(frozen=True)
class DurationModel:
    """A decision tree, with the feature names and flag values its splits reference by index."""

    tree: Tree
    features: tuple[str, ...]
    flag_texts: Mapping[int, str] = field(default_factory=dict)

    @classmethod
    def indexed(cls, tree: Tree, flag_index_df: DataFrame) -> Self:
        """Build a model from a tree trained on `INDEXED_FEATURES` and its flag category index."""
        splits = (node.split for node in tree.values() if node.split)
        used_indices = {
            (index,) for split in splits for index in split.left_categories or ()
        }
        used_flags_df = flag_index_df.join(
            create_small_dataframe(
                flag_index_df.sparkSession, used_indices, "flag_index int"
            ),
            "flag_index",
        )
        flag_texts = (
            dict(used_flags_df.select("flag_index", trips.FLAG_COLUMN).collect())
            if used_indices
            else {}
        )
        return cls(tree, INDEXED_FEATURES, flag_texts)

    def left_flags(self, node_no: int) -> list[str] | None:
        """Return the flag values routed left at a node, or None if it has no categorical split."""
        split = self.tree[node_no].split
        if split and split.left_categories:
            return [self.flag_texts[index] for index in split.left_categories]
        return None

    def _with_features(self, df: DataFrame) -> DataFrame:
        if self.features == TREE_FEATURES:
            return trips.with_tree_features(df)
        if self.features == CONTINUOUS_FEATURES:
            return trips.with_continuous_features(df)
        schema = f"flag_index int, {trips.FLAG_COLUMN} string"
        flag_index_df = broadcast(
            create_small_dataframe(df.sparkSession, self.flag_texts.items(), schema)
        )
        joined_df = df.dropna(subset=trips.FLAG_COLUMN).join(
            flag_index_df, trips.FLAG_COLUMN, "left"
        )
        flag_index = coalesce("flag_index", lit(_UNKNOWN_CATEGORY))
        return trips.with_route_features(joined_df.withColumn("flag_index", flag_index))

    def _path(self, location: NodeLocation) -> str:
        ancestors = (
            get_ancestor_at_depth(location.node_no, depth)
            for depth in range(get_node_depth(location.node_no))
        )
        rules = (
            (self.tree[node_no].split, self.left_flags(node_no))
            for node_no in ancestors
        )
        steps = [
            [self.features[split.feature], flags or split.threshold]
            for split, flags in rules
        ]
        return json.dumps(steps, ensure_ascii=False)

    def score(self, df: DataFrame) -> DataFrame:
        """Score raw trips, adding the leaf `node_no`, `y_pred` and the decision `path` as JSON.

        Features are derived as in training, and trips with a null feature are dropped. NaN values
        and flags unseen in training are routed to the right child.
        """
        required_cols = (*TRIP_MEASURES, "pickup_datetime", trips.FLAG_COLUMN)
        if missing_cols := [name for name in required_cols if name not in df.columns]:
            raise InputError(
                f"the model's features need the columns {', '.join(missing_cols)}"
            )
        not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in self.features)
        forest = Forest([self.tree])
        scored_df = forest.walk(
            with_feature_vector(
                self._with_features(df).where(not_null_filter), self.features
            )
        )
        path = forest.at_slot(self._path, "string").alias("path")
        return scored_df.select(
            *df.columns, "node_no", col("prediction").alias("y_pred"), path
        )


def fit_categorical(
    completed_trips_df: DataFrame, limits: TreeLimits = QUANTILE_PARAMS
) -> DurationModel:
    """Fit a tree that includes distance and treats the flag as an unordered categorical feature."""
    flag_index_df = trips.index_flags(completed_trips_df)
    train_df = trips.filter_trainable(
        trips.with_indexed_features(completed_trips_df, flag_index_df), INDEXED_FEATURES
    )
    tree = fit_quantile_tree(train_df, INDEXED_FEATURES, ["flag_index"], limits)
    return DurationModel.indexed(tree, flag_index_df)


def fit_continuous(
    completed_trips_df: DataFrame, limits: TreeLimits = QUANTILE_PARAMS
) -> DurationModel:
    """Fit a tree on eight numeric features, excluding distance."""
    train_df = trips.filter_trainable(
        trips.with_continuous_features(completed_trips_df), CONTINUOUS_FEATURES
    )
    tree = fit_quantile_tree(train_df, CONTINUOUS_FEATURES, limits=limits)
    return DurationModel(tree, CONTINUOUS_FEATURES)


def fit_equal_width(
    completed_trips_df: DataFrame, limits: TreeLimits = EQUAL_WIDTH_PARAMS
) -> DurationModel:
    """Fit a tree on ten features using equal-width bins."""
    tree = fit_equal_width_tree(
        trips.build_tree_examples(completed_trips_df), TREE_FEATURES, limits
    )
    return DurationModel(tree, TREE_FEATURES)
