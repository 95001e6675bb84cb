"""Save duration trees and score new trips using only the saved model files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitmill.errors import InputError
from fitmill.operators.duration_models import (
    DurationModel,
    fit_categorical,
    fit_continuous,
    fit_equal_width,
)
from fitmill.operators.frames import repartition_small_input, union_all
from fitmill.sources.models import build_nodes_table, read_duration_models
from fitmill.sources.sinks import write_table
from fitmill.sources.tables import read_table
from fitmill.workspace import resolve_output_folder, run_concurrently

_VARIANT_TRAINERS = {
    "categorical": fit_categorical,
    "continuous": fit_continuous,
    "equal_width": fit_equal_width,
}


def _score_variants(
    models: Mapping[str, DurationModel], trips_df: DataFrame
) -> DataFrame:
    return union_all(
        model.score(trips_df).withColumn("variant", lit(name))
        for name, model in models.items()
    )


def score_with_saved_models(model_path: str, trips_df: DataFrame) -> DataFrame:
    """Run `DurationModel.score` for each model saved at `model_path`, adding its name as `variant`.

    Raises `InputError` if no model is found or a model's features cannot be built from `trips_df`.
    """
    if not (models := read_duration_models(trips_df.sparkSession, model_path)):
        raise InputError(f"{model_path} holds no duration model")
    return _score_variants(models, trips_df)


def trip_saved_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the three tree variants, save them to `models`, and score with the reloaded models.

    Returns each tree's leaf, prediction and decision path for every version of every unlabelled
    trip. A variant with no training rows makes no predictions.
    """
    trips_df = repartition_small_input(read_table(spark, data_dir, "trips"))
    fit_results = run_concurrently(
        spark, *(partial(fit, trips_df) for fit in _VARIANT_TRAINERS.values())
    )
    fitted_models = dict(zip(_VARIANT_TRAINERS, fit_results))
    path = f"{resolve_output_folder(spark, output_dir)}/models"
    write_table(
        union_all(
            build_nodes_table(spark, *named_model)
            for named_model in fitted_models.items()
        ),
        path,
    )
    empty_models = {
        name: model for name, model in fitted_models.items() if not model.tree
    }
    models = read_duration_models(spark, path) | empty_models
    scored_df = _score_variants(models, read_table(spark, data_dir, "unlabeled_trips"))
    return scored_df.select("variant", "id", "sent_at", "node_no", "y_pred", "path")
