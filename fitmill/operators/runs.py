"""Join scores from external model runs to ground-truth labels, and compare runs pairwise."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, map_from_arrays, struct, when

from fitmill.functions.logistic import binarize
from fitmill.functions.numbers import all_finite
from fitmill.functions.sqltext import constant
from fitmill.operators.cards import LABEL, filter_labeled
from fitmill.operators.frames import collect_bounded, union_all
from fitmill.operators.joins import join_many_to_one

RUN_COLUMN = "run_name"

RIVALS_PER_PASS = 12


def filter_finite_scores(scores: DataFrame) -> DataFrame:
    """Keep the scores with a finite `margin`, as only those can be ranked."""
    return scores.where(all_finite(["margin"]))


def join_transactions(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join finite scores to their transactions and add a binary `prediction`."""
    joined_df = join_many_to_one(filter_finite_scores(scores), transactions, "txn_id")
    return joined_df.withColumn("prediction", binarize(col("margin"), 0.0))


def join_fraud_labels(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join finite scores to labelled transactions, adding `label` and `prediction`."""
    labels_df = filter_labeled(transactions).select("txn_id", col(LABEL).alias("label"))
    return join_transactions(scores, labels_df)


def filter_finite_estimates(estimates: DataFrame) -> DataFrame:
    """Keep the rows with a finite `estimate` and rename that column to `prediction`."""
    return estimates.where(all_finite(["estimate"])).withColumnRenamed(
        "estimate", "prediction"
    )


def join_trip_labels(
    estimates: DataFrame, trips: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join finite estimates, as `prediction`, to their trip durations, as `label`.

    Trips are deduplicated by `id`. `extra_cols` are additional trip columns to include; a trip is
    dropped if any of them, or its duration, is null.
    """
    labels_df = trips.selectExpr(
        "id", "double(trip_duration) AS label", *extra_cols
    ).dropna()
    return join_many_to_one(
        filter_finite_estimates(estimates), labels_df.dropDuplicates(["id"]), "id"
    )


def get_latest_per_run(df: DataFrame, item: str, score: str) -> DataFrame:
    """Return the latest row per run and item by `scored_at`, breaking ties by highest score."""
    order_cols = ["scored_at", score]
    other_cols = [
        name for name in df.columns if name not in (item, RUN_COLUMN, *order_cols)
    ]
    latest = F.max(struct(*order_cols, *other_cols)).alias("newest")
    return df.groupBy(item, RUN_COLUMN).agg(latest).select(item, RUN_COLUMN, "newest.*")


def list_run_names(scores: DataFrame) -> list[str]:
    """Return the distinct run names in code point order."""
    return sorted(
        row[RUN_COLUMN]
        for row in collect_bounded(scores.select(RUN_COLUMN).distinct(), "runs")
    )


def compare_runs(
    outcomes: DataFrame, item: str, run_names: list[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate over the items common to each pair of runs, with one row per `run_a` < `run_b`.

    `outcomes` has one row per run and item, with a non-null `outcome`. Each aggregate is a SQL
    template over `{a}` and `{b}`, the outcomes of the two runs; both are null for unshared items.

    This avoids a self-join. Each row gets the other runs' outcomes as columns and is aggregated
    under its own run, and only the aggregated results are exploded into pairs.
    """
    aggregates = {"n_shared": "count({b})", **aggregates}
    item_window = Window.partitionBy(item)

    def compare_batch(other_runs: tuple[str, ...]) -> DataFrame:
        other_outcomes = {
            f"rival_{i}": F.max(when(col(RUN_COLUMN) == run, col("outcome"))).over(
                item_window
            )
            for i, run in enumerate(other_runs)
        }
        agg_structs = []
        for other_col in other_outcomes:
            outcome_sql = f"if({other_col} IS NULL, NULL, outcome)"
            fields = (
                f"{sql.format(a=outcome_sql, b=other_col)} AS {name}"
                for name, sql in aggregates.items()
            )
            agg_structs.append(f"struct({', '.join(fields)})")
        totals_by_run = map_from_arrays(constant(list(other_runs), "string"), "totals")
        return (
            outcomes.withColumns(other_outcomes)
            .groupBy(col(RUN_COLUMN).alias("run_a"))
            .agg(expr(f"array({', '.join(agg_structs)}) AS totals"))
            .select("run_a", explode(totals_by_run).alias("run_b", "shared"))
            .select("run_a", "run_b", "shared.*")
        )

    batch_dfs = [
        compare_batch(batch)
        for batch in batched(run_names[1:] or [""], RIVALS_PER_PASS)
    ]
    return union_all(batch_dfs).where("run_a < run_b AND n_shared > 0")
