"""Feature statistics, unit-variance scaling and z-score standardization."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, posexplode

from fitmill.functions.sqltext import constant, double, identifier, to_double_array

MOMENTS_SCHEMA = (
    "feature string, n_rows bigint, mean_value double, "
    "sample_deviation double, population_deviation double"
)


class Moments(NamedTuple):
    """Summary statistics for one feature. `sample_deviation` is None for a single row."""

    n_rows: int
    mean_value: float
    sample_deviation: float | None
    population_deviation: float


_EMPTY_MOMENTS = Moments(0, 0.0, None, 0.0)


def compute_feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute one row of `Moments` per feature from batch or streaming input with finite values.

    A constant feature gets a standard deviation of exactly 0. Otherwise, rounding error from
    merging partial means could leave a tiny variance that scaling would amplify.
    """
    return (
        df.select(posexplode(to_double_array(features)).alias("position", "value"))
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean_value"),
            expr("if(min(value) = max(value), 0D, var_pop(value)) AS variance"),
        )
        .select(
            constant(list(features), "string")[col("position")].alias("feature"),
            "n_rows",
            "mean_value",
            expr("sqrt(variance * try_divide(n_rows, n_rows - 1)) AS sample_deviation"),
            expr("sqrt(variance) AS population_deviation"),
        )
    )


def collect_feature_moments(
    df: DataFrame, features: Sequence[str]
) -> dict[str, Moments]:
    """Collect the moments of each feature, in the order given, in one pass over the data."""
    moments = {
        name: Moments(*values)
        for name, *values in compute_feature_moments(df, features).collect()
    }
    return {name: moments.get(name, _EMPTY_MOMENTS) for name in features}


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to (value - centre) / deviation, or to 0 if its deviation is 0."""

    features: tuple[str, ...]
    centres: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def unit_deviation(cls, moments: Mapping[str, Moments]) -> Self:
        """Scale by the sample standard deviation without centring, preserving signs and zeros."""
        deviations = tuple(stats.sample_deviation or 0.0 for stats in moments.values())
        return cls(tuple(moments), (0.0,) * len(moments), deviations)

    @classmethod
    def z_score(cls, moments: Mapping[str, Moments]) -> Self:
        """Subtract the mean and divide by the population standard deviation, or by 1 if it is 0."""
        centres = tuple(stats.mean_value for stats in moments.values())
        deviations = tuple(
            stats.population_deviation or 1.0 for stats in moments.values()
        )
        return cls(tuple(moments), centres, deviations)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the features with their scaled values, leaving other columns unchanged."""
        exprs = {name: identifier(name) for name in df.columns}
        for name, centre, deviation in zip(
            self.features, self.centres, self.deviations
        ):
            scaled_sql = f"({exprs[name]} - {double(centre)}) / {double(deviation)}"
            exprs[name] = scaled_sql if deviation else "0D"
        return df.selectExpr(
            *(f"{sql} AS {identifier(name)}" for name, sql in exprs.items())
        )
