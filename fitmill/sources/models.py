"""Serialize and deserialize models as tables.

A saved duration model is a node table like `tree_nodes`. It also stores its feature names, flag
encoding and the flag values of its splits, so it needs no other metadata to make predictions.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from fitmill import storage
from fitmill.errors import InputError
from fitmill.layouts import CARD_FEATURES, TREE_FEATURES
from fitmill.operators.duration_models import FLAG_ENCODINGS, DurationModel
from fitmill.operators.frames import collect_bounded, create_small_dataframe
from fitmill.operators.linear import INTERCEPT, LinearModel
from fitmill.operators.trees.forest import NamedForest
from fitmill.operators.trees.model import (
    NODE_SCHEMA,
    ROOT,
    Node,
    Split,
    Tree,
    tree_to_rows,
)
from fitmill.sources.tables import SCHEMAS, read_table, table_path

_MODEL_SCHEMA = (
    f"tree_name string, {NODE_SCHEMA}, left_flags array<string>, "
    "features array<string>, flag_encoding string"
)


def parse_linear_models(
    weights: DataFrame, features: Sequence[str] = CARD_FEATURES
) -> dict[str, LinearModel]:
    """Return models by name. Missing or non-finite weights become 0; unknown terms are ignored."""
    terms_by_model: dict[str, dict[str, float]] = defaultdict(dict)
    for row in collect_bounded(weights, "stored weights"):
        terms_by_model[row.model_name][row.term] = (
            row.weight if math.isfinite(row.weight) else 0.0
        )
    return {
        name: LinearModel(
            tuple(features),
            tuple(terms.get(feature, 0.0) for feature in features),
            terms.get(INTERCEPT, 0.0),
        )
        for name, terms in sorted(terms_by_model.items())
    }


def build_weights_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Serialize models to the schema that `parse_linear_models` reads."""
    rows = [
        (name, *term)
        for name, model in models.items()
        for term in model.terms().items()
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["linear_weights"]).coalesce(1)


def _parse_split(row: Row, n_features: int) -> Split | None:
    categories = row.left_categories
    if row.feature not in range(n_features) or (
        row.threshold is None and not categories
    ):
        return None
    return Split(row.feature, row.threshold, tuple(categories) if categories else None)


def _build_reachable_tree(
    node_rows: Mapping[int, Row], n_features: int, node_no: int = ROOT
) -> Tree:
    row = node_rows[node_no]
    children = (2 * node_no, 2 * node_no + 1)
    split = _parse_split(row, n_features)
    if not (split and all(child in node_rows for child in children)):
        return {node_no: Node(row.prediction)}
    left, right = (
        _build_reachable_tree(node_rows, n_features, child) for child in children
    )
    return {node_no: Node(row.prediction, split=split)} | left | right


def _collect_nodes_by_tree(nodes: DataFrame) -> dict[str, dict[int, Row]]:
    nodes_by_tree: dict[str, dict[int, Row]] = defaultdict(dict)
    for row in collect_bounded(nodes, "stored tree nodes"):
        nodes_by_tree[row.tree_name][row.node_no] = row
    return dict(sorted(nodes_by_tree.items()))


def _parse_duration_model(name: str, node_rows: Mapping[int, Row]) -> DurationModel:
    """Build a model from the nodes reachable from the root. Without a root, the tree is empty.

    A node is a leaf unless it has a known feature, a threshold or categories, and both children.
    A tree with no stored feature names defaults to `TREE_FEATURES`.
    """
    first_row = next(iter(node_rows.values()))
    features = tuple(first_row.features or TREE_FEATURES)
    if (
        first_row.features
        and (features, first_row.flag_encoding) not in FLAG_ENCODINGS.items()
    ):
        raise InputError(
            f"tree {name} needs features that cannot be derived from trips: "
            f"{', '.join(features)}, with the flag as {first_row.flag_encoding}"
        )
    flags_by_category = {
        category: flag
        for row in node_rows.values()
        for category, flag in zip(row.left_categories or (), row.left_flags or ())
    }
    tree = _build_reachable_tree(node_rows, len(features)) if ROOT in node_rows else {}
    return DurationModel(tree, features, flags_by_category)


def read_duration_models(spark: SparkSession, path: str) -> dict[str, DurationModel]:
    """Read the node table at `path` and return its models by name."""
    if not storage.exists(spark, path):
        raise InputError(f"there is no model at {path}")
    nodes_by_tree = _collect_nodes_by_tree(
        spark.read.schema(_MODEL_SCHEMA).parquet(path).dropna(subset="node_no")
    )
    return {
        name: _parse_duration_model(name, node_rows)
        for name, node_rows in nodes_by_tree.items()
    }


def build_nodes_table(
    spark: SparkSession, name: str, model: DurationModel
) -> DataFrame:
    """Serialize a model to the schema that `read_duration_models` reads."""
    feature_metadata = (model.features, FLAG_ENCODINGS[model.features])
    rows = [
        (name, *row, model.left_flags(row[0]), *feature_metadata)
        for row in tree_to_rows(model.tree)
    ]
    return create_small_dataframe(spark, rows, _MODEL_SCHEMA).coalesce(1)


def load_linear_models(spark: SparkSession, data_dir: str) -> dict[str, LinearModel]:
    """Load the fraud models from the `linear_weights` table."""
    return parse_linear_models(read_table(spark, data_dir, "linear_weights"))


def load_trees(spark: SparkSession, data_dir: str) -> NamedForest:
    """Load the duration trees from the `tree_nodes` table. All must use `TREE_FEATURES`."""
    models = read_duration_models(spark, table_path(data_dir, "tree_nodes"))
    for name, model in models.items():
        if model.features != TREE_FEATURES:
            raise InputError(
                f"tree {name} numbers other features: {', '.join(model.features)}"
            )
    return NamedForest({name: model.tree for name, model in models.items()})
