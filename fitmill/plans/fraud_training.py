"""Train and evaluate the three fraud model variants using all labelled transactions."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from fitmill.layouts import CARD_FEATURES
from fitmill.operators import cards
from fitmill.operators.cards import LABEL
from fitmill.operators.classification_metrics import FRAUD_RATE_COLUMNS, evaluate
from fitmill.operators.frames import create_small_dataframe
from fitmill.operators.linear import score_with_models, with_prediction, with_margin
from fitmill.operators.logistic import (
    TrainingStats,
    fit_unweighted,
    fit_weighted,
    fit_weighted_per_fold,
    compute_training_stats,
)
from fitmill.operators.minibatch import Schedule, fit_minibatch
from fitmill.operators.sampling import DEFAULT_SEED, stratified_folds
from fitmill.operators.scaling import Scaler
from fitmill.sources.card_files import read_card_files
from fitmill.sources.sinks import write_report, write_table
from fitmill.sources.tables import read_table
from fitmill.workspace import resolve_output_folder, run_concurrently, stage


def _read_usable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.usable(read_table(spark, data_dir, "card_transactions"))


def _profile_transactions(df: DataFrame) -> TrainingStats:
    return compute_training_stats(df, CARD_FEATURES, LABEL)


def logreg_fit_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted model; return standard deviations and scaled coefficients by term."""
    train_df = _read_usable_transactions(spark, data_dir)
    stats = _profile_transactions(train_df)
    scaler = Scaler.unit_deviation(stats.moments)
    terms = fit_weighted(train_df, stats).scaled(scaler).terms()
    rows = zip(terms, [*scaler.deviations, 1.0], terms.values())
    return create_small_dataframe(
        spark, rows, "term string, deviation double, coefficient double"
    )


def logreg_fit_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unweighted, no-intercept model and return its coefficients on unscaled features."""
    train_df = _read_usable_transactions(spark, data_dir)
    model = fit_unweighted(train_df, _profile_transactions(train_df))
    return create_small_dataframe(
        spark, model.terms().items(), "term string, coefficient double"
    )


def logreg_fit_minibatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Fit the mini-batch model and return the standardised coefficients and loss for each epoch.

    The loss of each epoch's last batch is written to the `losses` report.
    """
    train_df = _read_usable_transactions(spark, data_dir)
    fit_result = fit_minibatch(
        train_df, "txn_id", _profile_transactions(train_df), schedule
    )
    write_report(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/losses",
        fit_result.loss_lines(),
    )
    rows = [
        (report.epoch, term, coefficient, report.loss)
        for report in fit_result.history
        for term, coefficient in report.scaled_model.terms().items()
    ]
    return create_small_dataframe(
        spark, rows, "epoch int, term string, coefficient double, loss double"
    )


def fraud_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three model variants on the transactions table and evaluate on the card files.

    `weights` is a JSON array of the coefficients on unscaled features, followed by the intercept.
    """
    train_df = _read_usable_transactions(spark, data_dir)
    stats = _profile_transactions(train_df)
    weighted, unweighted, minibatch, test_df = run_concurrently(
        spark,
        lambda: fit_weighted(train_df, stats),
        lambda: fit_unweighted(train_df, stats),
        lambda: fit_minibatch(train_df, "txn_id", stats).model,
        lambda: read_card_files(read_table(spark, data_dir, "card_lines")).rows,
    )
    models = {"weighted": weighted, "plain": unweighted, "minibatch": minibatch}
    scored_df = score_with_models(cards.usable(test_df), CARD_FEATURES, models)
    predictions_df = stage(
        scored_df.selectExpr(
            "model_name variant", f"{LABEL} label", "margin", "prediction"
        )
    )
    variants_df = create_small_dataframe(
        spark,
        [
            (name, stats.classes.n_rows, json.dumps(list(model.terms().values())))
            for name, model in models.items()
        ],
        "variant string, n_train bigint, weights string",
    )
    return variants_df.join(
        evaluate(predictions_df, ["variant"]), "variant", "left"
    ).selectExpr(
        "variant",
        "n_train",
        "nvl(n_pairs, 0) AS n_test",
        "weights",
        "auc",
        *(
            f"nvl({metric}, 0) AS {metric}"
            for metric in ("accuracy", *FRAUD_RATE_COLUMNS)
        ),
    )


def fraud_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute out-of-fold scores for all usable transactions with the class-weighted model.

    A single holdout set has few fraud cases; cross-validation tests each one once. Scores are
    written to `scores` and per-fold metrics to `fold_metrics`, whose null-fold row holds the means.
    """
    transactions_df = _read_usable_transactions(spark, data_dir)
    folds_df, stats = run_concurrently(
        spark,
        lambda: stratified_folds(transactions_df, "txn_id", LABEL, n_folds, seed),
        lambda: _profile_transactions(transactions_df),
    )
    models = fit_weighted_per_fold(folds_df, stats, n_folds)
    predictions_df = with_prediction(
        with_margin(folds_df, CARD_FEATURES, models, col("fold"))
    )
    folder = resolve_output_folder(spark, output_dir)
    scores_df = write_table(
        predictions_df.drop("time_s", *CARD_FEATURES), f"{folder}/scores"
    )
    fold_metrics_df = evaluate(scores_df.withColumnRenamed(LABEL, "label"), ["fold"])
    mean_exprs = (avg(metric).alias(metric) for metric in ("auc", *FRAUD_RATE_COLUMNS))
    write_table(
        fold_metrics_df.rollup("fold").agg(*mean_exprs), f"{folder}/fold_metrics"
    )
    return scores_df.select("txn_id", LABEL, "fold", "fraud_probability")
