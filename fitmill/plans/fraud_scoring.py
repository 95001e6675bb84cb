"""Score transactions and card files with the fraud models stored in `linear_weights`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    row_number,
)

from fitmill.functions.numbers import all_finite
from fitmill.functions.sqltext import constant
from fitmill.layouts import CARD_FEATURES
from fitmill.operators import cards
from fitmill.operators.cards import CSV_HEADER_NAMES, LABEL
from fitmill.operators.classes import count_classes
from fitmill.operators.classification_metrics import evaluate
from fitmill.operators.drift import population_stability
from fitmill.operators.frames import create_small_dataframe, repartition_small_input
from fitmill.operators.linear import loss_and_gradient, score_with_models
from fitmill.plans.reports import CLASS_WEIGHTED_REPORT_FIELDS, get_report_values
from fitmill.sources.card_files import read_screened_files, screen_card_files
from fitmill.sources.models import load_linear_models
from fitmill.sources.sinks import write_reports, write_table
from fitmill.sources.tables import read_table
from fitmill.workspace import resolve_output_folder

_SECONDS_PER_DAY = 86_400


def _read_complete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.complete(read_table(spark, data_dir, "card_transactions"))


def _score_with_stored_models(df: DataFrame, data_dir: str) -> DataFrame:
    return score_with_models(
        df, CARD_FEATURES, load_linear_models(df.sparkSession, data_dir)
    )


def logreg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's margin, probability and prediction for every complete transaction."""
    return _score_with_stored_models(
        _read_complete_transactions(spark, data_dir), data_dir
    ).select("model_name", "txn_id", "margin", "fraud_probability", "prediction")


def logreg_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Preview each model's predictions for the first `n_rows` complete, unlabelled transactions."""
    unlabeled = (
        _read_complete_transactions(spark, data_dir)
        .where(isnull(LABEL))
        .orderBy("txn_id")
        .limit(n_rows)
    )
    return _score_with_stored_models(unlabeled, data_dir).select(
        "model_name", "txn_id", "fraud_probability", "prediction"
    )


def logreg_loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's fraud-weighted loss and gradient on current data to check optimality.

    If there are no fraud rows, the class weight is undefined and the result is empty.
    """
    usable = cards.filter_labeled(_read_complete_transactions(spark, data_dir))
    pos_weight = count_classes(usable, LABEL).genuine_per_fraud
    scored = _score_with_stored_models(
        usable.where(lit(pos_weight is not None)), data_dir
    )
    return loss_and_gradient(
        scored, "model_name", CARD_FEATURES, LABEL, pos_weight or 0.0
    )


def fraud_top_alerts(
    spark: SparkSession, data_dir: str, per_day: int = 100
) -> DataFrame:
    """Return the highest-margin transactions per model and day, breaking ties by lowest ID.

    Spark applies the rank limit within every task before the shuffle, so a high-volume day is
    never shuffled in full to a single task.
    """
    timestamped = repartition_small_input(
        _read_complete_transactions(spark, data_dir).where(all_finite(["time_s"]))
    )
    rank_window = Window.partitionBy("model_name", "day_no").orderBy(
        desc("margin"), "txn_id"
    )
    return (
        _score_with_stored_models(timestamped, data_dir)
        .withColumn("day_no", floor(col("time_s") / _SECONDS_PER_DAY))
        .withColumn("alert_rank", row_number().over(rank_window))
        .where(col("alert_rank") <= per_day)
        .select(
            "model_name", "day_no", "alert_rank", "txn_id", "margin", "amount", LABEL
        )
    )


def fraud_feature_drift(
    spark: SparkSession, data_dir: str, psi_threshold: float = 0.25
) -> DataFrame:
    """Measure daily feature drift from the training data to indicate when to retrain a model.

    Each day's complete transactions are compared with the deciles of all labelled ones. A feature
    is flagged as `drifted` when its population stability index, `psi`, reaches `psi_threshold`.
    Sampling noise alone can trigger this on days with fewer than about 100 rows.
    """
    complete = _read_complete_transactions(spark, data_dir)
    day_no = floor(col("time_s") / _SECONDS_PER_DAY)
    timestamped = complete.where(all_finite(["time_s"])).withColumn("day_no", day_no)
    daily_psi = population_stability(
        timestamped, cards.filter_labeled(complete), CARD_FEATURES, ["day_no"]
    )
    return daily_psi.withColumn("drifted", col("psi") >= psi_threshold)


def fraud_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's weights and metrics on all usable transactions, and save to `reports`."""
    models = load_linear_models(spark, data_dir)
    scored = score_with_models(
        cards.filter_labeled(_read_complete_transactions(spark, data_dir)),
        CARD_FEATURES,
        models,
    )
    metrics_rows = evaluate(
        scored.withColumnRenamed(LABEL, "label"), ["model_name"]
    ).collect()
    metrics_by_model = {row.model_name: row for row in metrics_rows}
    reports, report_rows = {}, []
    for name, model in models.items():
        metrics = get_report_values(
            metrics_by_model.get(name), CLASS_WEIGHTED_REPORT_FIELDS
        )
        scalar_entries = {"Intercept": model.intercept, **metrics}
        reports[name] = {"Coefficients": model.weights, **scalar_entries}
        report_rows += [
            (name, *entry)
            for entry in (*zip(model.features, model.weights), *scalar_entries.items())
        ]
    write_reports(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/reports",
        "model_name",
        reports,
    )
    return create_small_dataframe(
        spark, report_rows, "model_name string, metric string, value double"
    )


def card_files_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the card files, score the accepted ones, and aggregate alerts per model and file.

    The scored lines are written to `scored_lines`, partitioned by model.
    """
    lines = read_table(spark, data_dir, "card_lines")
    models = load_linear_models(spark, data_dir)
    files = screen_card_files(lines)
    transactions = cards.complete(read_screened_files(lines, files))
    scored = score_with_models(transactions, CARD_FEATURES, models)
    keys = ["model_name", "file_name"]
    stored = write_table(
        scored.select(
            *keys, "line_no", *CSV_HEADER_NAMES, "prediction", "fraud_probability"
        ),
        f"{resolve_output_folder(spark, output_dir)}/scored_lines",
        per=["model_name"],
    )
    aggregations = {
        "n_scored": "count(*)",
        "n_flagged": "count_if(prediction = 1)",
        "n_flagged_fraud": f"count_if(prediction = 1 AND {LABEL} = 1)",
        "flagged_amount": "sum(amount) FILTER (WHERE prediction = 1)",
    }
    alerts = stored.groupBy(keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )
    return (
        files.rows.withColumn("model_name", explode(constant(list(models), "string")))
        .join(alerts, keys, "left")
        .selectExpr(*keys, "bad_line_no IS NULL AS accepted", *aggregations)
        .fillna(0)
    )
