"""Unregularized logistic regression, trained to convergence with optional class weights.

Spark's estimator scales features by their sample standard deviation internally and returns
coefficients on the original scale, so no scaled copy of the data is made.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from fitmill.errors import TrainingDataError
from fitmill.functions.sqltext import to_double_array
from fitmill.operators.classes import ClassCounts, count_classes
from fitmill.operators.linear import LinearModel
from fitmill.operators.scaling import Moments, collect_feature_moments
from fitmill.workspace import cached, run_concurrently

MAX_ITERATIONS = 100

# Each fit caches its own copy of the data. Above this size, one fit saturates the cluster anyway.
_MAX_ROWS_FOR_PARALLEL_FITS = 20_000_000


@dataclass(frozen=True)
class TrainingStats:
    """Summary statistics of the labeled data, required before training."""

    label: str
    moments: dict[str, Moments]
    classes: ClassCounts

    @property
    def varying(self) -> list[str]:
        """The non-constant features. Only these are fitted; the others get a weight of 0."""
        return [
            name
            for name, moments in self.moments.items()
            if moments.population_deviation
        ]


def compute_training_stats(
    df: DataFrame, features: Sequence[str], label: str
) -> TrainingStats:
    """Compute feature moments and class counts in one pass. Raise if either class is missing."""
    moments = collect_feature_moments(df, [*features, label])
    label_moments = moments.pop(label)
    n_fraud = round(label_moments.mean_value * label_moments.n_rows)
    class_counts = ClassCounts(n_fraud, label_moments.n_rows - n_fraud)
    class_counts.require_both()
    return TrainingStats(label, moments, class_counts)


def _assemble_examples(
    df: DataFrame, stats: TrainingStats, *passthrough_cols: str
) -> DataFrame:
    feature_array = to_double_array(stats.varying) if stats.varying else array(lit(0.0))
    label = col(stats.label).cast("double")
    return df.select(
        *passthrough_cols,
        array_to_vector(feature_array).alias("features"),
        label.alias("label"),
    )


def _fit(
    examples_df: DataFrame,
    stats: TrainingStats,
    weight: Column,
    fit_intercept: bool,
    max_iterations: int,
) -> LinearModel:
    estimator = LogisticRegression(
        weightCol="weight", fitIntercept=fit_intercept, maxIter=max_iterations
    )
    try:
        spark_model = estimator.fit(examples_df.withColumn("weight", weight))
    except IllegalArgumentException as error:
        raise TrainingDataError(
            f"the training rows cannot be fitted: {error}"
        ) from error
    if not math.isfinite(spark_model.intercept):
        raise TrainingDataError(
            "training needs both classes, but the training rows have only one"
        )
    weights = dict.fromkeys(stats.moments, 0.0)
    weights.update(zip(stats.varying, spark_model.coefficients.toArray().tolist()))
    return LinearModel(tuple(weights), tuple(weights.values()), spark_model.intercept)


def fit_weighted(
    df: DataFrame, stats: TrainingStats, max_iterations: int = MAX_ITERATIONS
) -> LinearModel:
    """Fit with an intercept, weighting each class by the proportion of the opposite class.

    The proportions come from `stats`, which may be computed on a superset of the training rows.
    """
    weight = stats.classes.balanced_weight("label")
    return _fit(_assemble_examples(df, stats), stats, weight, True, max_iterations)


def fit_weighted_per_fold(
    df: DataFrame,
    stats: TrainingStats,
    n_folds: int,
    max_iterations: int = MAX_ITERATIONS,
) -> list[LinearModel]:
    """Fit one class-weighted model per `fold` value, training on all other folds."""

    def fit_excluding_fold(fold: int) -> LinearModel:
        train_df = examples_df.where(col("fold") != fold)
        class_counts = count_classes(train_df, "label")
        class_counts.require_both()
        return _fit(
            train_df, stats, class_counts.balanced_weight("label"), True, max_iterations
        )

    with cached(_assemble_examples(df, stats, "fold")) as examples_df:
        if stats.classes.n_rows > _MAX_ROWS_FOR_PARALLEL_FITS:
            return [fit_excluding_fold(fold) for fold in range(n_folds)]
        fit_tasks = (partial(fit_excluding_fold, fold) for fold in range(n_folds))
        return run_concurrently(df.sparkSession, *fit_tasks)


def fit_unweighted(
    df: DataFrame, stats: TrainingStats, max_iterations: int = MAX_ITERATIONS
) -> LinearModel:
    """Fit without class weights or an intercept. `stats` must describe exactly the rows in `df`."""
    # A nonzero constant feature can act as an intercept, but Spark's estimator ignores it. Fit an
    # intercept instead, then convert it to that feature's weight.
    constant_features = {
        name: moments.mean_value
        for name, moments in stats.moments.items()
        if moments.mean_value and not moments.population_deviation
    }
    model = _fit(
        _assemble_examples(df, stats),
        stats,
        lit(1.0),
        bool(constant_features),
        max_iterations,
    )
    weights = dict(zip(model.features, model.weights))
    if constant_features:
        name, value = next(iter(constant_features.items()))
        weights[name] = model.intercept / value
    return LinearModel(model.features, tuple(weights.values()))
