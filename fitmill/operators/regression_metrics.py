"""Regression error metrics. The input must have finite `label` and `prediction` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    map_from_arrays,
    percentile_approx,
)

from fitmill.functions.sqltext import constant

ERROR_SUMS_SCHEMA = "n_pairs bigint, label_sum double, squared_error_sum double, absolute_error_sum double"

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def with_residual(df: DataFrame) -> DataFrame:
    """Add `residual`, which is positive where the prediction was too low."""
    return df.withColumn("residual", expr("label - prediction"))


def regression_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_pairs`, `mean_label`, `mean_prediction`, `rmse`, `mae` and `r2` per group.

    `r2` is NaN when all labels in a group are equal.
    """
    mse_sql = "avg(residual * residual)"
    r2_sql = f"1 - try_divide({mse_sql}, var_pop(label))"
    return (
        with_residual(df)
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_pairs"),
            expr("avg(label) AS mean_label"),
            expr("avg(prediction) AS mean_prediction"),
            expr(f"sqrt({mse_sql}) AS rmse"),
            expr("avg(abs(residual)) AS mae"),
            expr(f"if(min(label) = max(label), double('nan'), {r2_sql}) AS r2"),
        )
    )


def error_sums(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `ERROR_SUMS_SCHEMA` columns per group.

    Unlike metrics, these sums are additive across batches.
    """
    return (
        with_residual(df)
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_pairs"),
            expr("sum(label) AS label_sum"),
            expr("sum(residual * residual) AS squared_error_sum"),
            expr("sum(abs(residual)) AS absolute_error_sum"),
        )
    )


def with_error_metrics(sums_df: DataFrame) -> DataFrame:
    """Add `mean_label`, `rmse` and `mae`, derived from the `ERROR_SUMS_SCHEMA` columns."""
    return sums_df.selectExpr(
        "*",
        "label_sum / n_pairs AS mean_label",
        "sqrt(squared_error_sum / n_pairs) AS rmse",
        "absolute_error_sum / n_pairs AS mae",
    )


def error_quantiles(
    df: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the absolute error.

    Returns one row per group and `pct`, with `n_pairs` and `abs_error`, always an observed value.
    """
    probabilities = constant([percentile / 100 for percentile in percentiles], "double")
    quantiles = percentile_approx(F.abs("residual"), probabilities, _QUANTILE_ACCURACY)
    return (
        with_residual(df)
        .groupBy(*by)
        .agg(
            count("*").alias("n_pairs"),
            map_from_arrays(constant(list(percentiles), "int"), quantiles).alias(
                "errors"
            ),
        )
        .select(*by, "n_pairs", explode("errors").alias("pct", "abs_error"))
        .select(*by, "pct", "n_pairs", "abs_error")
    )
