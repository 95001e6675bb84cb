"""Prepare trips for training: flag encodings, distances, feature tables and a train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitmill.functions.geo import mean_radius_distance_km, plain_km
from fitmill.functions.sqltext import to_double_array
from fitmill.functions.text import flag_is_yes, flag_not_falsy
from fitmill.layouts import COORDINATES, INDEXED_FEATURES, TREE_FEATURES
from fitmill.operators.sampling import Holdout, random_split
from fitmill.operators.trips import (
    FLAG_COLUMN,
    index_flags,
    build_tree_examples,
    with_indexed_features,
)
from fitmill.sources.sinks import write_train_test_split, write_table
from fitmill.sources.tables import read_table
from fitmill.workspace import resolve_output_folder


def trip_flag_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct store-and-forward flag with its count, index and binary encodings."""
    return index_flags(read_table(spark, data_dir, "trips")).withColumns(
        {"is_yes": flag_is_yes(FLAG_COLUMN), "not_falsy": flag_not_falsy(FLAG_COLUMN)}
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's great-circle distance with both formulas used by the duration models."""
    return read_table(spark, data_dir, "trips").select(
        "id",
        plain_km(COORDINATES).alias("plain_km"),
        mean_radius_distance_km(COORDINATES).alias("distance_km"),
    )


def _write_examples(
    examples_df: DataFrame, features: Sequence[str], folder: str
) -> DataFrame:
    """Write the id, label and feature vector, and return them with one column per feature."""
    assembled_df = examples_df.select(
        "id", "label", to_double_array(features).alias("features")
    )
    return write_table(assembled_df, f"{folder}/examples").selectExpr(
        "id",
        *(f"features[{index}] AS {name}" for index, name in enumerate(features)),
        "label",
    )


def trip_features_indexed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write nine features, including indexed flag, hour and distance, to `examples` as vectors."""
    examples_df = with_indexed_features(read_table(spark, data_dir, "trips"))
    return _write_examples(
        examples_df, INDEXED_FEATURES, resolve_output_folder(spark, output_dir)
    )


def trip_features_ten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ten features used to train equal-width trees to `examples` as vectors."""
    examples_df = build_tree_examples(read_table(spark, data_dir, "trips"))
    return _write_examples(
        examples_df, TREE_FEATURES, resolve_output_folder(spark, output_dir)
    )


def trip_random_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Split trips by id so that duplicates cannot leak between the training and test sets.

    Both sets are written with all columns, to `train` and `test`.
    """
    split_df = random_split(read_table(spark, data_dir, "trips"), ["id"], holdout)
    write_train_test_split(split_df, resolve_output_folder(spark, output_dir))
    return split_df.select("id", "held_out")
