"""Calibrate margins into probabilities that match observed rates using isotonic regression.

The best non-decreasing fit is a step function, found by pooling adjacent blocks of margins whose
rates do not increase (pool adjacent violators). Pooling order does not matter, so margin slices are
pooled in parallel, and only the few remaining blocks are combined and pooled again.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct

from fitmill.functions.arrays import binary_search
from fitmill.operators.classification_metrics import sliced_margin_counts
from fitmill.operators.frames import with_columns_once
from fitmill.operators.joins import LookupTable
from fitmill.operators.ranking import SLICE_COLUMN

# Halve very large margins so that their difference does not overflow.
_INTERPOLATION_EXPRS = (
    "get(margins, greatest(above - 1, 0)) AS x0",
    "nvl(get(margins, above), x0) AS x1",
    "get(rates, greatest(above - 1, 0)) AS y0",
    "nvl(get(rates, above), y0) AS y1",
    "if(x1 - x0 < double('inf'), 1D, 0.5D) AS unit",
    "nvl(try_divide(margin * unit - x0 * unit, x1 * unit - x0 * unit), 0) AS share",
    "if(share = 1, y1, least(y0 + share * (y1 - y0), y1)) AS calibrated_probability",
)


def _pool_blocks(blocks: DataFrame, *group_cols: str) -> DataFrame:
    def pool_adjacent_violators(table: pa.Table) -> pa.Table:
        table = table.sort_by("lo")
        n = table["n"].to_numpy()
        n_fraud = table["fraud"].to_numpy()
        first = np.arange(len(table))
        while len(starts := np.flatnonzero(np.diff(n_fraud / n, prepend=-1) > 0)) < len(
            n
        ):
            n = np.add.reduceat(n, starts)
            n_fraud = np.add.reduceat(n_fraud, starts)
            first = first[starts]
        last = np.append(first[1:], len(table)) - 1
        merged = {"hi": table["hi"].take(last), "n": n, "fraud": n_fraud}
        return pa.table(
            {name: table[name].take(first) for name in table.column_names} | merged
        )

    return blocks.groupBy(*group_cols).applyInArrow(
        pool_adjacent_violators, blocks.schema.toNullable()
    )


def fit_isotonic_curves(
    pairs: DataFrame, by: str, bounds: Sequence[float] | None = None
) -> DataFrame:
    """Fit `label` on `margin` per `by` group and return the breakpoints as `margins` and `rates`.

    Steps have distinct rates, so n pairs give at most about n**(2/3) steps, and usually n**(1/3).
    """
    points = sliced_margin_counts(pairs, [by], bounds).selectExpr(
        by,
        SLICE_COLUMN,
        "margin AS lo",
        "margin AS hi",
        "fraud + genuine AS n",
        "fraud",
    )
    steps = _pool_blocks(_pool_blocks(points, by, SLICE_COLUMN), by)
    breakpoints = steps.selectExpr(
        by, "explode(array(lo, hi)) AS margin", "fraud / n AS rate"
    )
    sorted_breakpoints = sort_array(collect_set(struct("margin", "rate")))
    curves = breakpoints.groupBy(by).agg(sorted_breakpoints.alias("corners"))
    return curves.selectExpr(by, "corners.margin AS margins", "corners.rate AS rates")


def calibrate(scores: DataFrame, curves: DataFrame, by: str) -> DataFrame:
    """Add the `calibrated_probability` of each `margin`, or null where there is no curve.

    Values are linearly interpolated between breakpoints and clamped outside their range.
    """
    joined = LookupTable.of(curves, by).attach_to(scores, "left")
    indexed = with_columns_once(
        joined, {"above": binary_search(col("margins"), col("margin"))}
    )
    return indexed.selectExpr("*", *_INTERPOLATION_EXPRS).select(
        *scores.columns, "calibrated_probability"
    )
