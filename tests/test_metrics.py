"""Tests of metrics against hand-computed values, Spark ML evaluators and documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from fitmill.operators import runs
from fitmill.operators.classification_metrics import binned_auc, evaluate
from fitmill.operators.frames import create_small_dataframe
from fitmill.operators.regression_metrics import regression_metrics
from fitmill.operators.scaling import Scaler, collect_feature_moments
from fitmill.plans.fraud_runs import fraud_auc_binned, fraud_auc_exact
from fitmill.plans.trip_runs import trip_error_quantiles, trip_run_comparison
from fitmill.sources.tables import read_table
from tests.compare import assert_matches_sql


def test_classification_metrics_match_known_values(spark):
    scores = zip([4.0, 3.0, 3.0, 2.0, 0.0, -2.0, -4.0, -4.0], [1, 0, 1, 0, 1, 0, 0, 0])
    df = create_small_dataframe(spark, scores, "margin double, label int")
    metrics = evaluate(df.selectExpr("*", "double(margin > 0) AS prediction")).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (2, 2, 1, 3)
    assert metrics.auc == pytest.approx(5 / 6)
    assert metrics.accuracy == metrics.weighted_recall == 0.625
    assert metrics.weighted_precision == 0.65625
    assert metrics.fraud_f1 == pytest.approx(4 / 7)


def test_classification_metrics_match_spark_evaluators(spark):
    df = spark.range(3000).selectExpr(
        "double(id % 9 = 0) AS label",
        "rint(20 * sin(id) + 9 * label) AS margin",
        "double(margin > 0) AS prediction",
    )
    metrics = evaluate(df).first()
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="margin", numBins=0)
    assert metrics.auc == pytest.approx(auc_evaluator.evaluate(df))
    spark_metric_names = {
        "weighted_precision": "weightedPrecision",
        "fraud_f1": "fMeasureByLabel",
    }
    for name, spark_name in spark_metric_names.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=spark_name, metricLabel=1
        )
        assert metrics[name] == pytest.approx(evaluator.evaluate(df))


@pytest.mark.parametrize(
    "margin",
    [
        "wave",
        "if(id % 3 = 0, 0, wave)",
        "rint(wave)",
        "exp(300 * wave)",
        "1 + wave / 1e12",
        "7D",
    ],
)
def test_binned_auc_approximates_exact_auc_across_margin_distributions(spark, margin):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "'run' AS run",
        "int(id % 29 = 0) AS label",
        "sin(id) + label * 0.7 AS wave",
        f"{margin} AS margin",
        "0D AS prediction",
    )
    estimate = binned_auc(df, ["run"]).first()
    assert estimate.n_pairs == 40_000
    assert estimate.auc == pytest.approx(evaluate(df).first().auc, abs=0.0025)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_binned_auc_approximates_exact_auc_per_run(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert sorted(fraud_auc_binned(spark, data_dir).collect()) == [
        (name, n_fraud + n_genuine, pytest.approx(auc, abs=0.0025))
        for name, n_fraud, n_genuine, auc in sorted(
            fraud_auc_exact(spark, data_dir).collect()
        )
    ]


def test_regression_metrics_match_known_values(spark):
    df = create_small_dataframe(
        spark, [(1, 2), (2, 2), (3, 2), (6, 4)], "label double, prediction double"
    )
    metrics = regression_metrics(df).first()
    assert (metrics.rmse, metrics.mae, metrics.r2) == pytest.approx(
        (1.5**0.5, 1, 4 / 7)
    )


def test_constant_column_has_zero_variance_regardless_of_partitioning(spark):
    constant_df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1D AS label", "1D * id AS prediction"
    )
    assert math.isnan(regression_metrics(constant_df).first().r2)
    for df in (constant_df, constant_df.limit(1)):
        scaler = Scaler.unit_deviation(collect_feature_moments(df, ["label"]))
        assert scaler.transform(df).select("label").distinct().collect() == [(0.0,)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_error_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inputs = (
        read_table(spark, data_dir, table) for table in ("trip_estimates", "trips")
    )
    pdf = runs.join_trip_labels(*inputs).toArrow().to_pandas()
    quantiles = trip_error_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 4 * pdf.run_name.nunique()
    for run_name, pct, n_pairs, error in quantiles:
        errors = np.abs(pdf.label - pdf.prediction)[pdf.run_name == run_name].to_numpy()
        assert n_pairs == len(errors) and error in errors
        assert (errors < error).sum() <= (pct / 100 + 0.001) * n_pairs + 1
        assert (errors <= error).sum() >= (pct / 100 - 0.001) * n_pairs - 1


def test_run_comparison_covers_all_runs_across_multiple_passes(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(runs, "RIVALS_PER_PASS", 4)
    assert_matches_sql(
        trip_run_comparison(spark, awkward_dir), awkward_dir, "trip_run_comparison"
    )
