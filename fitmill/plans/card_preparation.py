"""Prepare card transactions for training: vectorising, scaling, weighting, splitting and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitmill.functions.sqltext import to_double_array
from fitmill.layouts import CARD_FEATURES
from fitmill.operators import cards
from fitmill.operators.cards import LABEL
from fitmill.operators.classes import class_balance, count_classes
from fitmill.operators.sampling import (
    DEFAULT_SEED,
    Holdout,
    assign_minibatches,
    stratified_split,
)
from fitmill.operators.scaling import Scaler, collect_feature_moments
from fitmill.sources.sinks import write_train_test_split, write_tables
from fitmill.sources.tables import read_table
from fitmill.workspace import resolve_output_folder


def card_labeled_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each transaction for training and report why any are unusable.

    Usable rows are written to `examples` as a label and a feature vector, the rest to `unusable`.
    """
    validated = cards.with_validation_columns(
        read_table(spark, data_dir, "card_transactions")
    )
    features = to_double_array(CARD_FEATURES).alias("features")
    examples, unusable = write_tables(
        resolve_output_folder(spark, output_dir),
        examples=validated.where("usable").select("txn_id", "label", features),
        unusable=validated.where("NOT usable"),
    )
    usable = examples.selectExpr(
        "txn_id",
        "label",
        "0 AS n_invalid",
        "string(NULL) AS first_invalid",
        "true AS usable",
    )
    return usable.unionByName(unusable.select(usable.columns))


def card_scale_unit_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features of complete transactions to unit sample standard deviation, without centring."""
    complete = cards.complete(read_table(spark, data_dir, "card_transactions"))
    scaler = Scaler.unit_deviation(collect_feature_moments(complete, CARD_FEATURES))
    return scaler.transform(complete.drop("time_s", LABEL))


def card_scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise features of complete transactions, fitting the scaler on labelled rows only."""
    complete = cards.complete(read_table(spark, data_dir, "card_transactions"))
    moments = collect_feature_moments(cards.filter_labeled(complete), CARD_FEATURES)
    is_fitted = any(stats.n_rows for stats in moments.values())
    unscaled = complete.select(
        "txn_id", cards.is_labeled().alias("is_training"), *CARD_FEATURES
    )
    return Scaler.z_score(moments).transform(unscaled.where(lit(is_fitted)))


def card_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud class balance across all transactions."""
    return class_balance(read_table(spark, data_dir, "card_transactions"), LABEL)


def card_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class training weights for each labelled transaction."""
    labeled = cards.filter_labeled(read_table(spark, data_dir, "card_transactions"))
    class_counts = count_classes(labeled, LABEL)
    return labeled.select(
        "txn_id",
        LABEL,
        class_counts.balanced_weight(LABEL).alias("balanced_weight"),
        class_counts.positive_weight(LABEL).alias("positive_weight"),
    )


def card_stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Hold out an exact fraction of the labelled transactions, stratified by label.

    Both sets are written with all columns, to `train` and `test`.
    """
    labeled = cards.filter_labeled(read_table(spark, data_dir, "card_transactions"))
    split = stratified_split(labeled, "txn_id", LABEL, holdout)
    write_train_test_split(split, resolve_output_folder(spark, output_dir))
    return split.select("txn_id", LABEL, "held_out")


def card_minibatch_assignment(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 10,
    batch_size: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each usable transaction to a mini-batch, reshuffling for every epoch."""
    usable = cards.usable(read_table(spark, data_dir, "card_transactions"))
    return assign_minibatches(usable, "txn_id", epochs, batch_size, seed)
