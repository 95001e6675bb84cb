"""Binary classification metrics for fraud scores.

The input is any DataFrame with a finite `margin`, a `label` of 0 or 1 and, for metrics based on
predicted classes, a `prediction`. `group_cols` names the columns that identify a run or model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
)

from fitmill.functions.logistic import sigmoid
from fitmill.functions.sqltext import constant
from fitmill.operators.ranking import (
    SLICE_COLUMN,
    with_presliced_running_totals,
    slice_bounds,
    with_slice,
)

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
FRAUD_RATE_COLUMNS = ("fraud_precision", "fraud_recall", "fraud_f1")

_RATE_EXPRS = (
    "tp + fp + fn + tn AS n_pairs",
    "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
    "nvl(try_divide(tp, tp + fp), 0) AS fraud_precision",
    "nvl(try_divide(tp, tp + fn), 0) AS fraud_recall",
    "nvl(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS fraud_f1",
    "nvl(try_divide(tn, tn + fn), 0) AS genuine_precision",
)
# Weighted by class support. For recall the weights cancel, so it equals accuracy.
_WEIGHTED_RATE_EXPRS = (
    "try_divide((tp + fn) * fraud_precision + (tn + fp) * genuine_precision, n_pairs)"
    " AS weighted_precision",
    "accuracy AS weighted_recall",
)


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the `tp`, `fp`, `fn` and `tn` counts per group, with fraud as the positive class."""
    return scored_df.groupBy(*group_cols).agg(
        expr("count_if(label = 1 AND prediction = 1) AS tp"),
        expr("count_if(label = 0 AND prediction = 1) AS fp"),
        expr("count_if(label = 1 AND prediction = 0) AS fn"),
        expr("count_if(label = 0 AND prediction = 0) AS tn"),
    )


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add metrics derived from the confusion counts. Undefined per-class metrics default to 0."""
    return counts_df.selectExpr("*", *_RATE_EXPRS).selectExpr(
        "*", *_WEIGHTED_RATE_EXPRS
    )


def _count_by_margin(
    scored_df: DataFrame, group_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Count each class per distinct margin, so tied rows are combined before any shuffle."""
    return scored_df.groupBy(*group_cols, "margin", *extra_cols).agg(
        expr("count_if(label = 1) AS fraud"), expr("count_if(label = 0) AS genuine")
    )


def sliced_margin_counts(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    bounds: Sequence[float] | None,
    *extra_cols: str,
) -> DataFrame:
    """Return the `fraud` and `genuine` counts and the `SLICE_COLUMN` for each distinct margin.

    `bounds` only affects load balancing. Passing the `slice_bounds` of a DataFrame that is cheaper
    to read saves a pass over `scored_df`.
    """
    bounds = slice_bounds(scored_df, "margin") if bounds is None else bounds
    return with_slice(
        _count_by_margin(scored_df, group_cols, *extra_cols), "margin", bounds
    )


def _compute_auc(
    counts_df: DataFrame, group_cols: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Compute `auc` by counting concordant pairs within each slice, then across slices.

    The second window spans a whole group, but holds only one row per slice.
    """
    totals = [F.sum(name).alias(name) for name in ("fraud", "genuine", *sum_cols)]
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within_slice_sum = F.sum("genuine").over(
        running_window.partitionBy(SLICE_COLUMN, *group_cols).orderBy("margin")
    )
    cross_slice_sum = F.sum("genuine").over(
        running_window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    )
    return (
        counts_df.withColumn("so_far", within_slice_sum)
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(expr("sum(fraud * (so_far - genuine / 2)) AS wins"), *totals)
        .withColumn("so_far", cross_slice_sum)
        .groupBy(*group_cols)
        .agg(expr("sum(wins + double(fraud) * (so_far - genuine)) AS wins"), *totals)
        .withColumn("auc", expr("try_divide(wins, double(fraud) * genuine)"))
    )


def evaluate(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Compute the exact `auc`, class counts, confusion counts and all derived metrics.

    `auc` is the fraction of (fraud, genuine) pairs in which fraud has the larger margin, with ties
    counting as half. It is null if a class is missing. `prediction` must be a function of `margin`.
    """
    counts_df = sliced_margin_counts(
        scored_df, group_cols, bounds, "prediction"
    ).selectExpr(
        "*",
        "if(prediction = 1, fraud, 0) AS tp",
        "if(prediction = 1, genuine, 0) AS fp",
    )
    return with_rates(
        _compute_auc(counts_df, group_cols, "tp", "fp").selectExpr(
            *group_cols,
            "auc",
            "fraud AS n_fraud",
            "genuine AS n_genuine",
            "tp",
            "fp",
            "fraud - tp AS fn",
            "genuine - fp AS tn",
        )
    )


def binned_auc(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 1000
) -> DataFrame:
    """Compute `n_pairs` and an approximate `auc`, shuffling only fixed-size sketches.

    Each class is split into `n_bins` / 2 equal-frequency margin bins, each represented by its
    median. This shifts either class's distribution by at most 1 / `n_bins`, so the error stays
    within about 2 / `n_bins` regardless of outliers or ties.
    """
    bins_per_class = n_bins // 2
    median_percentiles = constant(
        [(i + 0.5) / bins_per_class for i in range(bins_per_class)], "double"
    )
    bins_df = (
        scored_df.groupBy(*group_cols, "label")
        .agg(
            percentile_approx("margin", median_percentiles, 5 * n_bins).alias(
                "margins"
            ),
            count("*"),
        )
        .toDF(*group_cols, "label", "margins", "class_size")
        .repartition(*group_cols)
        .select("*", posexplode("margins").alias("group_no", "margin"))
    )
    counts_df = bins_df.groupBy(*group_cols, "margin").agg(
        expr("count_if(label = 1) AS fraud"),
        expr("count_if(label = 0) AS genuine"),
        expr("sum(if(group_no = 0, class_size, 0)) AS n_pairs"),
    )
    return _compute_auc(
        counts_df.withColumn(SLICE_COLUMN, lit(0)), group_cols, "n_pairs"
    ).select(*group_cols, "n_pairs", "auc")


def roc_curve(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Compute ROC counts and rates, using each distinct margin as an inclusive threshold."""
    sum_exprs = {"tp": col("fraud"), "fp": col("genuine")}
    counts_df = sliced_margin_counts(scored_df, group_cols, bounds).withColumn(
        SLICE_COLUMN, -col(SLICE_COLUMN)
    )
    return with_presliced_running_totals(
        counts_df, group_cols, [desc("margin")], sum_exprs
    ).selectExpr(
        *group_cols,
        "margin",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        "tp / (tp + fp) AS fraud_precision",
    )


def threshold_sweep(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute metrics for each `threshold_pct` from 1 to 99; `is_best` marks the highest F1.

    Each row is counted once, in the bucket of the highest threshold its probability exceeds. The
    99 output rows are summed from those buckets, which avoids exploding the input.
    """
    histogram_df = (
        scored_df.withColumn("p", sigmoid(col("margin")))
        .selectExpr("*", "int(rint(p * 100)) AS nearest")
        .groupBy(
            *group_cols, "label", expr("nearest - int(p <= nearest / 100) AS exceeded")
        )
        .agg(count("*").alias("n"))
        .groupBy(*group_cols)
        .agg(collect_list(struct("label", "exceeded", "n")).alias("bands"))
    )

    def build_count_sql(label: int, comparison: str) -> str:
        condition = f"band.label = {label} AND band.exceeded {comparison} threshold_pct"
        return (
            f"aggregate(bands, 0L, (total, band) -> total + if({condition}, band.n, 0))"
        )

    counts_df = histogram_df.selectExpr(
        "*", "explode(sequence(1, 99)) AS threshold_pct"
    ).selectExpr(
        *group_cols,
        "threshold_pct",
        f"{build_count_sql(1, '>=')} AS tp",
        f"{build_count_sql(0, '>=')} AS fp",
        f"{build_count_sql(1, '<')} AS fn",
        f"{build_count_sql(0, '<')} AS tn",
    )
    f1_window = Window.partitionBy(*group_cols).orderBy(
        desc("fraud_f1"), "threshold_pct"
    )
    return with_rates(counts_df).withColumn(
        "is_best", row_number().over(f1_window) == 1
    )
