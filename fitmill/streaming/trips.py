"""Streaming jobs for raw trip lines, completed trips, unlabeled trips and duration estimates."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, first, struct, when

from fitmill.layouts import CONTINUOUS_FEATURES, TREE_FEATURES
from fitmill.operators import trips
from fitmill.operators.frames import repartition_small_input, union_all
from fitmill.operators.joins import join_many_to_one
from fitmill.operators.regression_metrics import (
    ERROR_SUMS_SCHEMA,
    error_sums,
    with_error_metrics,
)
from fitmill.operators.runs import filter_finite_estimates
from fitmill.operators.trees.forest import with_feature_vector
from fitmill.sources.models import load_trees
from fitmill.sources.tables import read_table
from fitmill.sources.trip_files import is_kept, parse_by_position
from fitmill.streaming.runner import (
    LARGE_STATE_CONF,
    TriggerConfig,
    StreamJob,
    batch_time,
)
from fitmill.streaming.tables import BatchLog, MergedTable, make_sum_merge
from fitmill.workspace import cached

_LEAF_KEY = ("tree_name", "node_no")
_DAILY_KEY = ("run_name", "pickup_date")
_PICKUP_DATE_EXPR = "date(pickup_datetime) AS pickup_date"

# A trip is new only if all of its records arrived in the current batch.
_ONLY_ARRIVAL_EXPR = (
    "if(min(arrival) = max(arrival), min(arrival), NULL) AS only_arrival"
)

# Let AQE coalesce cached joins, or even a tiny one gets a task and a file per shuffle partition.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def _open_ingest_logs(spark: SparkSession, folder: str) -> tuple[BatchLog, BatchLog]:
    line_fields = "file_name string, line_no bigint, status string"
    numeric_fields = ", ".join(
        f"{name} double" for name in (*CONTINUOUS_FEATURES, "label")
    )
    trip_fields = f"id string, pickup_datetime timestamp_ntz, {trips.FLAG_COLUMN} string, {numeric_fields}"
    return (
        BatchLog(spark, f"{folder}/trips", f"{line_fields}, {trip_fields}"),
        BatchLog(spark, f"{folder}/quarantine", f"{line_fields}, line string"),
    )


def read_ingested(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the parsed trips, and the quarantined lines with their raw text and status."""
    valid_log, quarantine_log = _open_ingest_logs(spark, output_dir)
    return valid_log.read(), quarantine_log.read()


def stream_trip_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append well-formed lines to a typed table, and all others to a quarantine table.

    Each line is parsed independently by field position, so a header is treated as malformed. The
    result has a row for every input line.
    """
    job = StreamJob(spark, data_dir, output_dir, trigger)
    valid_log, quarantine_log = _open_ingest_logs(spark, job.folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_log.append(batch_df.where(is_kept()), batch_id)
            quarantine_log.append(batch_df.where(~is_kept()), batch_id)

    lines = repartition_small_input(
        job.arriving("trip_lines"), read_table(spark, data_dir, "trip_lines")
    )
    rejected_text = when(~is_kept(), col("line")).alias("line")
    job.run_batches(
        parse_by_position(lines).select(*valid_log.columns, rejected_text), write_batch
    )
    combined_df = valid_log.read().unionByName(
        quarantine_log.read(), allowMissingColumns=True
    )
    return combined_df.select(
        "file_name", "line_no", "status", "id", "pickup_datetime", "label"
    )


def _open_predictions_table(spark: SparkSession, folder: str) -> MergedTable:
    def get_latest_predictions(df: DataFrame) -> DataFrame:
        latest = F.max(struct("sent_at", "y_pred")).alias("winner")
        return (
            df.groupBy("id", "tree_name")
            .agg(latest)
            .select("tree_name", "id", "winner.*")
        )

    schema = "tree_name string, id string, sent_at timestamp_ntz, y_pred double"
    return MergedTable(spark, f"{folder}/predictions", schema, get_latest_predictions)


def read_current_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest version's `sent_at` and prediction for each tree and trip."""
    return _open_predictions_table(spark, output_dir).read()


def stream_trip_prediction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert one prediction per tree and trip as trips and their corrections arrive.

    The version with the latest `sent_at` is kept, with ties broken by the larger prediction, so a
    late-arriving older version has no effect. Versions with a null feature are ignored.
    """
    job = StreamJob(spark, data_dir, output_dir, trigger)
    features_df = with_feature_vector(
        trips.filter_scorable(job.arriving("unlabeled_trips")), TREE_FEATURES
    )
    scored_df = load_trees(spark, data_dir).walk(features_df)
    predictions = scored_df.selectExpr(
        "tree_name", "id", "sent_at", "prediction AS y_pred"
    )
    job.run_batches(predictions, _open_predictions_table(spark, job.folder).apply)
    return read_current_predictions(spark, job.folder)


def _open_leaves_table(spark: SparkSession, folder: str) -> MergedTable:
    schema = f"tree_name string, node_no bigint, {ERROR_SUMS_SCHEMA}"
    return MergedTable(spark, f"{folder}/leaves", schema, make_sum_merge(*_LEAF_KEY))


def read_refreshed_leaves(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each leaf's running trip count, mean duration and RMSE of its saved prediction."""
    return with_error_metrics(_open_leaves_table(spark, output_dir).read()).selectExpr(
        *_LEAF_KEY,
        "n_pairs AS n_trips",
        "mean_label AS new_prediction",
        "rmse AS old_rmse",
    )


def stream_tree_leaf_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Refresh the saved trees' leaf predictions from completed trips, without retraining.

    Trips are deduplicated by id across batches using Spark's state store. An aggregation is used
    instead of `dropDuplicates` so that duplicates are combined before the shuffle.
    """
    job = StreamJob(spark, data_dir, output_dir, trigger, LARGE_STATE_CONF)
    forest = load_trees(spark, data_dir)
    examples = trips.build_tree_examples(job.arriving("trips")).withColumn(
        "arrival", batch_time()
    )
    first_values = (first(name).alias(name) for name in (*TREE_FEATURES, "label"))
    deduplicated_trips = examples.groupBy("id").agg(
        expr(_ONLY_ARRIVAL_EXPR), *first_values
    )
    new_trips = deduplicated_trips.where(col("only_arrival") == batch_time())
    leaves_table = _open_leaves_table(spark, job.folder)

    def update_leaf_stats(batch_df: DataFrame, batch_id: int) -> None:
        leaves_table.apply(error_sums(forest.walk(batch_df), _LEAF_KEY), batch_id)

    job.run_updates(
        with_feature_vector(new_trips, TREE_FEATURES).select("x", "label"),
        update_leaf_stats,
    )
    return read_refreshed_leaves(spark, job.folder)


def _open_daily_table(spark: SparkSession, folder: str) -> MergedTable:
    schema = f"run_name string, pickup_date date, {ERROR_SUMS_SCHEMA}"
    return MergedTable(spark, f"{folder}/daily", schema, make_sum_merge(*_DAILY_KEY))


def read_daily_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current matched estimate count, RMSE and MAE for each run and pickup date."""
    errors = with_error_metrics(_open_daily_table(spark, output_dir).read())
    return errors.select(*_DAILY_KEY, "n_pairs", "rmse", "mae")


def _open_pending_estimates_log(
    spark: SparkSession, folder: str, batch_ts: int
) -> BatchLog:
    """Open the log of one batch's unmatched estimates. Each entry supersedes the previous one."""
    schema = "id string, run_name string, prediction double"
    return BatchLog(spark, f"{folder}/waiting_estimates/{batch_ts}", schema)


def _stream_estimates_and_trips(job: StreamJob) -> DataFrame:
    """Union each batch's estimates with the completed trips whose state the batch updates.

    Each trip has an `is_new` flag and `asked`, the timestamps of the batches with estimates for it.
    Trips with no estimates yet are kept in the state store but not emitted.
    """
    completed_trips = job.arriving("trips").selectExpr(
        "id", _PICKUP_DATE_EXPR, "double(trip_duration) label"
    )
    valid_trips = completed_trips.dropna().withColumn("arrival", batch_time())
    estimates = filter_finite_estimates(job.arriving("trip_estimates")).select(
        "id", "run_name", "prediction", batch_time().alias("asked_at")
    )
    agg_exprs = (
        "max(pickup_date) pickup_date",
        "max(label) label",
        "collect_set(asked_at) asked",
    )
    trip_state = (
        valid_trips.unionByName(
            estimates.select("id", "asked_at"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(*map(expr, (*agg_exprs, _ONLY_ARRIVAL_EXPR)))
        .withColumn("is_new", col("only_arrival") == batch_time())
    )
    matched_trips = trip_state.where("label IS NOT NULL AND size(asked) > 0")
    return estimates.unionByName(matched_trips, allowMissingColumns=True)


def stream_trip_daily_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join estimates to completed trips as both arrive, and update each run's daily error metrics.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep every row in
    state forever and send all estimates for a trip to one task. Here the state store has one row per
    id. An estimate is counted immediately if its trip is known, and otherwise goes to its batch's
    pending log. A new trip reads only the logs with estimates for it, and removes those estimates.
    """
    job = StreamJob(
        spark, data_dir, output_dir, trigger, LARGE_STATE_CONF | _ADAPTIVE_CACHE_CONF
    )
    daily_table = _open_daily_table(spark, job.folder)

    def update_daily_errors(batch_df: DataFrame, batch_id: int) -> None:
        batch_timestamps = expr("explode(if(is_new, asked, array(asked_at)))")
        matched_dfs = []
        with ExitStack() as stack:
            for (batch_ts,) in (
                batch_df.select(batch_timestamps).dropna().distinct().collect()
            ):
                pending_log = _open_pending_estimates_log(
                    job.spark, job.folder, batch_ts
                )
                if previous_batch_ids := pending_log.before(batch_id):
                    estimates = pending_log.read(previous_batch_ids[-1:])
                else:
                    estimates = batch_df.where(col("asked_at") == batch_ts).select(
                        pending_log.columns
                    )
                matched_trips = batch_df.where(array_contains("asked", batch_ts))
                labels = matched_trips.select("id", "pickup_date", "label")
                joined_df = stack.enter_context(
                    cached(join_many_to_one(estimates, labels, "id", "left"))
                )
                pending_log.append(joined_df.where("label IS NULL"), batch_id)
                matched_dfs.append(joined_df.where("label IS NOT NULL"))
            if matched_dfs:
                daily_table.apply(
                    error_sums(union_all(matched_dfs), _DAILY_KEY), batch_id
                )

    job.run_updates(
        _stream_estimates_and_trips(job), update_daily_errors, always_read=True
    )
    return read_daily_errors(spark, job.folder)
