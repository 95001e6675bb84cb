"""Feature engineering for the three taxi trip duration models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from fitmill.functions.geo import mean_radius_distance_km, plain_km
from fitmill.functions.numbers import all_finite
from fitmill.functions.text import flag_is_yes, flag_not_falsy
from fitmill.layouts import COORDINATES, TREE_FEATURES, TRIP_MEASURES
from fitmill.operators.categories import build_category_index, with_category_index
from fitmill.operators.frames import with_columns_once

FLAG_COLUMN = "store_and_fwd_flag"


def _with_common_features(trips: DataFrame) -> DataFrame:
    expressions = {name: f"double({name})" for name in TRIP_MEASURES}
    expressions["pickup_hour"] = "double(hour(pickup_datetime))"
    if "trip_duration" in trips.columns:
        expressions["label"] = "double(trip_duration)"
    return trips.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_continuous_features(trips: DataFrame) -> DataFrame:
    """Add the `CONTINUOUS_FEATURES`, and `label` if the trips have a duration."""
    return _with_common_features(trips).withColumn("flag", flag_is_yes(FLAG_COLUMN))


def with_tree_features(trips: DataFrame) -> DataFrame:
    """Add the `TREE_FEATURES`, and `label` if the trips have a duration."""
    base_features = _with_common_features(trips).withColumns(
        {
            "flag": flag_not_falsy(FLAG_COLUMN),
            "pickup_weekday": expr("double(weekday(pickup_datetime))"),
        }
    )
    return with_columns_once(
        base_features, {"distance_km": mean_radius_distance_km(COORDINATES)}
    )


def index_flags(trips: DataFrame) -> DataFrame:
    """Return each distinct flag with its `n_rows` and `flag_index`, indexed most frequent first."""
    return build_category_index(trips, FLAG_COLUMN, "flag_index")


def with_indexed_features(
    trips: DataFrame, flag_index: DataFrame | None = None
) -> DataFrame:
    """Add the `INDEXED_FEATURES` and `label`, dropping trips with missing or invalid feature inputs.

    `flag_index` is the category index that a model was trained with. By default it is built from
    all input trips, before filtering.
    """
    flag_index = index_flags(trips) if flag_index is None else flag_index
    return with_route_features(
        with_category_index(trips, flag_index, FLAG_COLUMN, "flag_index")
    )


def with_route_features(trips: DataFrame) -> DataFrame:
    """Apply the rest of `with_indexed_features` to trips that already have a `flag_index`."""
    valid_trips = trips.where(isnotnull("pickup_datetime") & all_finite(TRIP_MEASURES))
    return with_columns_once(
        _with_common_features(valid_trips), {"plain_km": plain_km(COORDINATES)}
    )


def filter_trainable(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep examples whose label and features are all finite, including duplicates and outliers."""
    return examples.where(all_finite([*features, "label"]))


def build_tree_examples(trips: DataFrame) -> DataFrame:
    """Build training or evaluation examples for a ten-feature tree from completed trips."""
    return filter_trainable(with_tree_features(trips), TREE_FEATURES)


def filter_scorable(trips: DataFrame) -> DataFrame:
    """Add the ten `TREE_FEATURES` and keep trips with no null features. NaN is allowed."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in TREE_FEATURES)
    return with_tree_features(trips).where(all_not_null)
