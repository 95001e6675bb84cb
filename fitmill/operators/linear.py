"""Linear models and scoring. Scoring is a projection and needs no join or shuffle."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
)

from fitmill.functions.logistic import binarize, log_loss, log_loss_gradient, sigmoid
from fitmill.functions.sqltext import constant, identifier, to_double_array
from fitmill.operators.frames import with_columns_once
from fitmill.operators.scaling import Scaler

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A model of the log odds of fraud: the intercept plus the weighted sum of the features."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float = 0.0

    def terms(self) -> dict[str, float]:
        """Return the weights by name in feature order, followed by the intercept."""
        return {
            **dict(zip(self.features, self.weights, strict=True)),
            INTERCEPT: self.intercept,
        }

    def scaled(self, scaler: Scaler) -> Self:
        """Convert a model for raw features to the equivalent model for scaled features."""
        weights = tuple(map(operator.mul, self.weights, scaler.deviations))
        shift = math.sumprod(self.weights, scaler.centres)
        return type(self)(self.features, weights, self.intercept + shift)

    def unscaled(self, scaler: Scaler) -> Self:
        """Convert a model fitted on scaled features to the equivalent model for raw features."""
        weights = tuple(
            weight / deviation if deviation else 0.0
            for weight, deviation in zip(self.weights, scaler.deviations, strict=True)
        )
        shift = math.sumprod(weights, scaler.centres)
        return type(self)(self.features, weights, self.intercept - shift)


def with_margin(
    df: DataFrame,
    features: Sequence[str],
    models: Sequence[LinearModel],
    model_index: Column,
) -> DataFrame:
    """Add `margin`, the log odds predicted by the model at `model_index`."""
    fields = [f"w{i}" for i in range(len(features) + 1)]
    terms = constant(
        [dict(zip(fields, model.terms().values(), strict=True)) for model in models],
        f"struct<{', '.join(f'{field}: double' for field in fields)}>",
    )
    products = (
        f"terms.{field} * {identifier(name)}" for field, name in zip(fields, features)
    )
    margin = expr(f"terms.{fields[-1]} + ({' + '.join(products)})")
    with_terms_df = df.withColumn("terms", terms[model_index])
    return with_columns_once(with_terms_df, {"margin": margin}).drop("terms")


def with_prediction(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add `fraud_probability` from `margin`, and `prediction` (1 if probability > `threshold`)."""
    probability = sigmoid(col("margin"))
    return df.withColumns(
        {
            "fraud_probability": probability,
            "prediction": binarize(probability, threshold),
        }
    )


def score(df: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """Add `margin`, `fraud_probability` and `prediction`."""
    return with_prediction(with_margin(df, model.features, [model], lit(0)), threshold)


def score_with_models(
    df: DataFrame, features: Sequence[str], models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per input row and model, with `model_name` and the columns `score` adds.

    A model predicts fraud where its margin is above 0.
    """
    model_names = constant(list(models), "string")
    exploded_df = df.select(
        "*", posexplode(model_names).alias("model_no", "model_name")
    )
    margin = col("margin")
    return (
        with_margin(exploded_df, features, list(models.values()), col("model_no"))
        .withColumns(
            {"fraud_probability": sigmoid(margin), "prediction": binarize(margin, 0.0)}
        )
        .drop("model_no")
    )


def loss_and_gradient(
    scored_df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    positive_weight: float,
) -> DataFrame:
    """Compute the mean weighted log loss and its gradient, with one row per group and term."""
    margin, y_true = col("margin"), col(label)
    row_loss_df = scored_df.select(
        group_col,
        to_double_array(features).alias("x"),
        log_loss(margin, y_true, positive_weight).alias("loss"),
        log_loss_gradient(margin, y_true, positive_weight).alias("slope"),
    )
    gradient_sums_sql = ", ".join(f"sum(slope * x[{i}])" for i in range(len(features)))
    totals_df = row_loss_df.groupBy(group_col).agg(
        expr(f"array({gradient_sums_sql}, sum(slope)) AS sums"),
        count("*").alias("n_rows"),
        avg("loss").alias("loss"),
    )
    sums_by_term = map_from_arrays(constant([*features, INTERCEPT], "string"), "sums")
    return totals_df.select("*", explode(sums_by_term).alias("term", "total")).select(
        group_col, "term", expr("total / n_rows AS gradient"), "loss"
    )
