"""Feature drift between new data and a model's training data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode,
)

from fitmill.functions.sqltext import constant, to_double_array
from fitmill.operators.ranking import values_at_ranks

# Lower bound on a bin's share, so the logarithm is defined for empty bins.
_MIN_SHARE = 1e-4

_PSI_TERMS_EXPR = "zip_with(shares, expected, (p, q) -> (p - q) * ln(p / q))"


def _values(df: DataFrame, features: Sequence[str], *keys: str) -> DataFrame:
    return df.select(
        *keys, posexplode(to_double_array(features)).alias("series", "value")
    )


def population_stability(
    df: DataFrame,
    baseline_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Compute `n_rows` and the population stability index (`psi`) per group and `feature`.

    Each feature is binned at the exact quantiles of `baseline_df`; a value on an edge falls in the
    lower bin. PSI is 0 when the group's bin distribution matches the baseline and grows as they
    diverge. Features must be finite. Only bin counts are shuffled. An empty baseline gives no rows.
    """
    if n_bins < 2:
        raise ValueError(f"n_bins must be at least 2, not {n_bins}")

    def get_quantile_ranks(sizes: dict[int, int]) -> dict[int, list[int]]:
        return {
            series: [math.ceil(size * k / n_bins) for k in range(1, n_bins)]
            for series, size in sizes.items()
        }

    quantiles = values_at_ranks(_values(baseline_df, features), get_quantile_ranks)
    bin_edges = constant(
        [edge for series in sorted(quantiles) for edge in quantiles[series]], "double"
    )
    feature_edges = (
        get(bin_edges, col("series") * (n_bins - 1) + k) for k in range(n_bins - 1)
    )
    bin_no = sum((col("value") > edge).cast("int") for edge in feature_edges)
    raw_shares = (count_if(col("bin_no") == k) / count("*") for k in range(n_bins))
    shares = array(*(greatest(share, lit(_MIN_SHARE)) for share in raw_shares))

    def compute_bin_shares(input_df: DataFrame, *keys: str) -> DataFrame:
        return (
            _values(input_df, features, *keys)
            .withColumn("bin_no", bin_no)
            .groupBy(*keys, "series")
            .agg(count("*").alias("n_rows"), shares.alias("shares"))
        )

    expected_df = compute_bin_shares(baseline_df).selectExpr(
        "series", "shares AS expected"
    )
    joined_df = compute_bin_shares(df, *group_cols).join(
        broadcast(expected_df), "series"
    )
    return joined_df.select(
        *group_cols,
        constant(list(features), "string")[col("series")].alias("feature"),
        "n_rows",
        expr(f"aggregate({_PSI_TERMS_EXPR}, 0D, (total, term) -> total + term) AS psi"),
    )
