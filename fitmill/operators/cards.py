"""Filters and validation for card transactions used in scoring and training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    size,
    when,
    zip_with,
)

from fitmill.functions.numbers import all_finite
from fitmill.functions.sqltext import constant, to_double_array

LABEL = "class"

# Pass-through columns included in exports, mapped to their CSV header names.
CSV_HEADER_NAMES = {"time_s": "Time", "amount": "Amount", LABEL: "Class"}

_NON_FEATURE_COLUMNS = ("txn_id", "file_name", "line_no", "time_s", LABEL)


def feature_columns(
    df: DataFrame, exclude: Sequence[str] = _NON_FEATURE_COLUMNS
) -> tuple[str, ...]:
    """Return column names in schema order, excluding the keys, time and label by default."""
    return tuple(name for name in df.columns if name not in exclude)


def is_labeled() -> Column:
    """Return a condition that is true for class 0 or 1 and false otherwise, including for null."""
    return coalesce(col(LABEL).isin(0, 1), lit(False))


def filter_labeled(df: DataFrame) -> DataFrame:
    """Return rows with class 0 or 1, regardless of their feature values."""
    return df.where(col(LABEL).isin(0, 1))


def complete(df: DataFrame) -> DataFrame:
    """Return rows that are valid for scoring: every feature is finite."""
    return df.where(all_finite(feature_columns(df)))


def usable(df: DataFrame) -> DataFrame:
    """Return rows that are valid for training: labeled, with every feature finite."""
    return complete(filter_labeled(df))


def with_validation_columns(df: DataFrame) -> DataFrame:
    """Add `label`, `usable` and the invalid-feature diagnostics `n_invalid` and `first_invalid`."""
    features = feature_columns(df)
    invalid_names = zip_with(
        to_double_array(features),
        constant(list(features), "string"),
        lambda value, name: when(~(value * 0.0).eqNullSafe(0.0), name),
    )
    return (
        df.withColumn("invalid", array_compact(invalid_names))
        .withColumns(
            {
                "label": when(is_labeled(), col(LABEL).cast("double")),
                "n_invalid": size("invalid"),
                "first_invalid": get("invalid", 0),
                "usable": is_labeled() & all_finite(features).eqNullSafe(True),
            }
        )
        .drop("invalid")
    )
