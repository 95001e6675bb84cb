"""Convert log odds (the margin) to probabilities, predictions and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when


def sigmoid(margin: Column) -> Column:
    """Return the positive-class probability, or 0 if the exponential overflows."""
    return 1.0 / (1.0 + exp(-margin))


def binarize(score: Column, threshold: float) -> Column:
    """Return 1.0 if the score is strictly above the threshold, else 0.0."""
    return (score > threshold).cast("double")


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflowing for large values."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def log_loss(margin: Column, label: Column, positive_weight: float | None) -> Column:
    """Return the per-row log loss, multiplied by `positive_weight` when the label is 1."""
    positive_loss = softplus(-margin) * positive_weight
    return when(label == 1, positive_loss).otherwise(softplus(margin))


def log_loss_gradient(margin: Column, label: Column, positive_weight: float) -> Column:
    """Return the derivative of `log_loss` with respect to the margin."""
    positive_gradient = sigmoid(-margin) * -positive_weight
    return when(label == 1, positive_gradient).otherwise(sigmoid(margin))
