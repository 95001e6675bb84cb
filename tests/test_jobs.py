"""End-to-end job tests, run on tables and on synthetic CSV files through the CLI."""

import gzip
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fitmill import cli
from fitmill.errors import InputError, OutputError, TrainingDataError
from fitmill.layouts import (
    CONTINUOUS_FEATURES,
    INDEXED_FEATURES,
    TREE_FEATURES,
    TRIP_MEASURES,
)
from fitmill.operators import cards, trips
from fitmill.operators.minibatch import Schedule
from fitmill.operators.sampling import random_split
from fitmill.operators.trees.forest import predict
from fitmill.operators.trees.growth import (
    EQUAL_WIDTH_PARAMS,
    TreeLimits,
    fit_equal_width_tree,
)
from fitmill.plans import fraud_jobs, trip_jobs
from fitmill.plans.ingest import (
    card_scan_strict,
    trip_scan_labeled,
    trip_scan_positional,
)
from fitmill.plans.saved_models import score_with_saved_models
from fitmill.plans.tree_training import trip_variant_comparison
from fitmill.sources.lines import LINE_KEY
from fitmill.sources.models import parse_linear_models
from fitmill.sources.tables import read_table
from fitmill.sources.trip_files import parse_by_position
from tests import brute_force, tables
from tests.outputs import (
    read_csv_rows,
    kept,
    read_single_csv,
    list_part_files,
    read_report,
    snapshot_folder,
)

RAW_TRIP_COLUMNS = (*TRIP_MEASURES, "pickup_datetime", "store_and_fwd_flag")


def join_result_with_inputs(result, inputs, keys):
    """Join a job's result to its input columns, asserting that the row counts match."""
    assert result.count() == inputs.count()
    extra_columns = [name for name in inputs.columns if name not in result.columns]
    return result.join(inputs.select(*keys, *extra_columns).distinct(), list(keys))


def check_fraud_outputs(spark, df, output_dir):
    """Check predictions against the saved model, and output files against the held-out rows."""
    (model,) = parse_linear_models(
        spark.read.parquet(kept(output_dir, "model"))
    ).values()
    pdf = df.toArrow().to_pandas()
    x = pdf[list(model.features)].to_numpy()
    labels = pdf["class"].to_numpy()
    margins = x @ model.weights + model.intercept
    held_out = pdf.held_out.to_numpy()
    assert pdf.fraud_probability.to_numpy() == pytest.approx(1 / (1 + np.exp(-margins)))
    assert (pdf.prediction == (pdf.fraud_probability > 0.5)).all()
    assert abs(held_out.sum() - 0.2 * len(x)) <= 2 * math.sqrt(len(x))

    header, lines = read_single_csv(output_dir / "predictions")
    assert header == "Time,Amount,Class,prediction,fraud_probability"
    assert sorted(float(line[-1]) for line in lines) == sorted(
        pdf.fraud_probability[held_out]
    )
    metrics = read_report(output_dir / "metrics")
    auc = brute_force.pairwise_auc(margins[held_out], labels[held_out])
    assert float(metrics["AUC"]) == pytest.approx(auc) and auc > 0.65
    is_correct = pdf.prediction == labels
    assert float(metrics["Accuracy"]) == pytest.approx(is_correct[held_out].mean())
    assert (
        int(read_report(kept(output_dir, "counts"))["Held-out rows"]) == held_out.sum()
    )
    return x, labels, margins, ~held_out


def test_weighted_fraud_job(spark, sample_dir, tmp_path):
    transactions = read_table(spark, sample_dir, "card_transactions")
    result = fraud_jobs.fraud_weighted_job(spark, sample_dir, output_dir=str(tmp_path))
    joined_df = join_result_with_inputs(result, cards.usable(transactions), ["txn_id"])
    x, labels, margins, train = check_fraud_outputs(spark, joined_df, tmp_path)
    weights = brute_force.balanced_weights(labels)[train]
    loss = np.average(brute_force.log_losses(margins, labels)[train], weights=weights)
    assert (
        loss < brute_force.compute_optimal_loss(x[train], labels[train], weights) + 1e-4
    )
    metrics = read_report(tmp_path / "metrics")
    linear_term = x / x.std(axis=0, ddof=1) @ json.loads(metrics["Coefficients"])
    assert linear_term + float(metrics["Intercept"]) == pytest.approx(margins)
    assert int(
        read_report(kept(tmp_path, "counts"))["Unusable rows"]
    ) == transactions.count() - len(x)


def test_profile_training_only_prevents_holdout_leakage(spark, awkward_dir):
    transactions = read_table(spark, awkward_dir, "card_transactions")
    split_df = random_split(transactions, ["txn_id"])
    relabeled_df = split_df.withColumn("class", expr("if(held_out, 1, class)")).drop(
        "held_out"
    )
    baseline_model, relabeled_model = (
        fraud_jobs.run_weighted_job(df, profile_training_only=True).model
        for df in (transactions, relabeled_df)
    )
    assert baseline_model.terms() == pytest.approx(relabeled_model.terms())


def test_plain_fraud_job(spark, sample_dir, tmp_path):
    result = fraud_jobs.fraud_plain_job(spark, sample_dir, output_dir=str(tmp_path))
    joined_df = join_result_with_inputs(
        result, cards.usable(card_scan_strict(spark, sample_dir)), LINE_KEY
    )
    x, labels, margins, train = check_fraud_outputs(spark, joined_df, tmp_path)
    optimal_loss = brute_force.compute_optimal_loss(
        x[train], labels[train], np.ones(train.sum()), intercept=False
    )
    assert brute_force.log_losses(margins, labels)[train].mean() < optimal_loss + 1e-4
    assert read_report(tmp_path / "metrics")["Model Intercept"] == "0.0"
    assert not spark.read.parquet(kept(tmp_path, "refused_files")).isEmpty()


def test_minibatch_fraud_job(spark, sample_dir, tmp_path):
    result = fraud_jobs.fraud_minibatch_job(spark, sample_dir, output_dir=str(tmp_path))
    usable_df = cards.usable(read_table(spark, sample_dir, "card_transactions"))
    joined_df = join_result_with_inputs(result, usable_df, ["txn_id"])
    x, labels, margins, train = check_fraud_outputs(spark, joined_df, tmp_path)
    assert (~train).sum() == math.ceil(len(x) / 5)
    metrics = read_report(tmp_path / "metrics")
    assert list(metrics)[:10] == [f"Epoch {epoch} Loss" for epoch in range(1, 11)]
    assert list(metrics)[10:] == ["AUC", "Accuracy", "Precision", "Recall", "F1 Score"]
    assert float(metrics["Recall"]) == pytest.approx(
        (margins[~train & (labels == 1)] > 0).mean()
    )
    assert len(read_report(kept(tmp_path, "preview"))) == 5
    train_arrays = (
        array[train]
        for array in (margins, x, labels, brute_force.fraud_weights(labels))
    )
    assert brute_force.relative_loss_reduction(*train_arrays) > 0.6


def test_minibatch_job_fits_scaler_on_train_and_class_weights_on_all_rows(
    spark, awkward_dir
):
    transactions = read_table(spark, awkward_dir, "card_transactions")
    full_batch_schedule = Schedule(rate=0.1, epochs=4, batch_size=10_000)
    result = fraud_jobs.run_minibatch_job(transactions, schedule=full_batch_schedule)
    joined_df = join_result_with_inputs(
        result.predictions, cards.usable(transactions), ["txn_id"]
    ).orderBy("txn_id")
    x, labels = brute_force.card_matrix(joined_df)
    train = brute_force.matrix(joined_df, ["held_out"]).ravel() == 0
    z = brute_force.standardise_with_intercept(x[train])
    weights = brute_force.fraud_weights(labels)[train]
    expected = z @ brute_force.fit_sequential_adam(
        z, labels[train], weights, 4, 10_000, 0.1
    )
    margins = x[train] @ result.model.weights + result.model.intercept
    assert margins == pytest.approx(expected, abs=1e-6)


def check_tree_invariants(pdf, features, prediction_col="prediction"):
    train_pdf = pdf[~pdf.held_out]
    assert pdf[prediction_col].nunique() <= 32
    assert pdf.groupby(list(features))[prediction_col].nunique().max() == 1
    leaf_means = train_pdf.groupby(prediction_col).label.mean()
    assert leaf_means.to_numpy() == pytest.approx(leaf_means.index.to_numpy())
    x = train_pdf[list(features)].to_numpy()
    labels = train_pdf.label.to_numpy()
    assert (
        (labels - train_pdf[prediction_col]) ** 2
    ).sum() <= brute_force.quartile_tree_sse(x, labels)


def compute_regression_metrics(pdf, prediction_col="prediction"):
    """Return the RMSE, MAE and R2 of the predictions."""
    residuals = pdf.label - pdf[prediction_col]
    mse = (residuals**2).mean()
    return [mse**0.5, residuals.abs().mean(), 1 - mse / pdf.label.var(ddof=0)]


def check_trip_outputs(pdf, output_dir):
    residuals = (pdf.label - pdf.prediction)[pdf.held_out]
    header, lines = read_single_csv(output_dir / "predictions")
    assert header == "id,label,prediction,residual"
    exported = sorted((line[0], float(line[3])) for line in lines)
    assert exported == sorted(zip(pdf.id[pdf.held_out], residuals))
    metrics = {
        name: float(value)
        for name, value in read_report(output_dir / "metrics").items()
    }
    expected = dict(
        zip(("RMSE", "MAE", "R2"), compute_regression_metrics(pdf[pdf.held_out]))
    )
    assert metrics == pytest.approx(expected)


def test_indexed_trip_job(spark, awkward_dir, tmp_path):
    result = trip_jobs.trip_indexed_job(spark, awkward_dir, output_dir=str(tmp_path))
    examples = trips.with_indexed_features(read_table(spark, awkward_dir, "trips"))
    trainable_df = trips.filter_trainable(examples, INDEXED_FEATURES).select(
        "id", *INDEXED_FEATURES
    )
    pdf = join_result_with_inputs(result, trainable_df, ["id"]).toArrow().to_pandas()
    assert pdf.groupby("id").held_out.nunique().max() == 1
    check_tree_invariants(pdf, INDEXED_FEATURES)
    check_trip_outputs(pdf, tmp_path)
    raw_df = read_table(spark, awkward_dir, "trips")
    rescored_df = score_with_saved_models(kept(tmp_path, "model"), raw_df)
    assert (
        result.select("id", "prediction")
        .subtract(rescored_df.select("id", "y_pred"))
        .isEmpty()
    )


def test_positional_trip_job(spark, sample_dir, tmp_path):
    result = trip_jobs.trip_positional_job(spark, sample_dir, output_dir=str(tmp_path))
    scanned_df = trip_scan_positional(spark, sample_dir)
    trainable_df = trips.filter_trainable(scanned_df, CONTINUOUS_FEATURES)
    pdf = join_result_with_inputs(result, trainable_df, LINE_KEY).toArrow().to_pandas()
    check_tree_invariants(pdf, CONTINUOUS_FEATURES)
    check_trip_outputs(pdf, tmp_path)
    counts = read_report(kept(tmp_path, "counts"))
    assert (
        int(counts["Rows read"]) == scanned_df.count()
        and int(counts["Malformed lines"]) > 0
    )
    raw_df = parse_by_position(read_table(spark, sample_dir, "trip_lines")).select(
        *LINE_KEY, *RAW_TRIP_COLUMNS
    )
    rescored_df = score_with_saved_models(kept(tmp_path, "model"), raw_df).select(
        *LINE_KEY, "y_pred"
    )
    assert result.select(*LINE_KEY, "prediction").subtract(rescored_df).isEmpty()


def test_trip_job_metrics_match_job_predictions(spark, awkward_dir):
    reported = {
        job: metrics
        for job, *metrics in trip_jobs.trip_job_metrics(spark, awkward_dir).collect()
    }
    for job in (trip_jobs.trip_indexed_job, trip_jobs.trip_positional_job):
        pdf = job(spark, awkward_dir).toArrow().to_pandas()
        expected = (
            "held_out",
            len(pdf),
            pdf.held_out.sum(),
            *compute_regression_metrics(pdf[pdf.held_out]),
        )
        assert reported[job.__name__] == pytest.approx(expected)
    examples = trips.filter_trainable(
        trip_scan_labeled(spark, awkward_dir), TREE_FEATURES
    )
    tree = fit_equal_width_tree(examples, TREE_FEATURES)
    pdf = predict(examples, TREE_FEATURES, tree).toArrow().to_pandas()
    expected = ("training", len(pdf), len(pdf), *compute_regression_metrics(pdf))
    assert reported["trip_equal_width_job"] == pytest.approx(expected)


def test_fraud_job_metrics_match_job_predictions(spark, awkward_dir):
    reported = fraud_jobs.fraud_job_metrics(spark, awkward_dir).collect()
    assert len(reported) == 3
    for job, *metrics in reported:
        pdf = getattr(fraud_jobs, job)(spark, awkward_dir).toArrow().to_pandas()
        test_pdf = pdf[pdf.held_out]
        is_fraud, is_flagged = (
            test_pdf["class"].to_numpy() == 1,
            test_pdf.prediction.to_numpy() == 1,
        )
        tp, fp, fn, tn = (
            (a & b).sum()
            for a in (is_flagged, ~is_flagged)
            for b in (is_fraud, ~is_fraud)
        )
        auc = brute_force.pairwise_auc(test_pdf.fraud_probability.to_numpy(), is_fraud)
        accuracy = (tp + tn) / len(test_pdf)
        precision = tp / max(tp + fp, 1)
        weighted_precision = is_fraud.mean() * precision + (
            ~is_fraud
        ).mean() * tn / max(tn + fn, 1)
        fraud_metrics = [precision, tp / (tp + fn), 2 * tp / (2 * tp + fp + fn)]
        counts = [len(pdf), len(test_pdf), tp, fp, fn, tn]
        assert metrics == pytest.approx(
            [*counts, auc, accuracy, weighted_precision, accuracy, *fraud_metrics]
        )


def test_tree_variants_share_train_test_split_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    result = trip_variant_comparison(spark, awkward_dir, f"{tmp_path}/out")
    examples = trips.build_tree_examples(
        trips.with_indexed_features(read_table(spark, awkward_dir, "trips"))
    )
    pdf = join_result_with_inputs(result, examples, ["id"]).toArrow().to_pandas()
    check_tree_invariants(pdf, INDEXED_FEATURES, "pred_categorical")
    is_yes = (pdf.store_and_fwd_flag.str.strip().str.upper() == "Y").astype(float)
    check_tree_invariants(
        pdf.assign(flag=is_yes), CONTINUOUS_FEATURES, "pred_continuous"
    )
    train_pdf = pdf[~pdf.held_out]
    x = train_pdf[list(TREE_FEATURES)].to_numpy()
    labels = train_pdf.label.to_numpy()
    nodes = brute_force.fit_reference_equal_width_tree(
        x, labels, EQUAL_WIDTH_PARAMS
    ).values()
    leaf_means = sorted(mean for _, mean, split in nodes if not split)
    assert sorted(pdf.pred_equal_width.unique()) == pytest.approx(leaf_means)
    variant_metrics = spark.read.parquet(f"{tmp_path}/out/variant_metrics").collect()
    assert len(variant_metrics) == 3
    for variant, *metrics in variant_metrics:
        assert metrics == pytest.approx(
            compute_regression_metrics(pdf[pdf.held_out], f"pred_{variant}")
        )

    held_out_ids = set(pdf.id[pdf.held_out])
    relabeled_trips = [
        {**row, "trip_duration": 1} if row["id"] in held_out_ids else row
        for row in tables.make_edge_case_tables()["trips"]
    ]
    rerun_df = trip_variant_comparison(
        spark, tables.write_tables(tmp_path / "data", trips=relabeled_trips)
    )
    assert sorted(rerun_df.drop("label").collect()) == sorted(
        result.drop("label").collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        fraud_jobs.fraud_weighted_job,
        fraud_jobs.fraud_plain_job,
        fraud_jobs.fraud_minibatch_job,
        trip_jobs.trip_indexed_job,
        trip_jobs.trip_positional_job,
        trip_jobs.trip_equal_width_job,
    ],
)
def test_job_without_training_rows_fails_and_writes_nothing(
    spark, empty_dir, tmp_path, job
):
    with pytest.raises(TrainingDataError):
        job(spark, empty_dir, output_dir=f"{tmp_path}/out")
    assert not list(tmp_path.iterdir())


def test_unwritable_output_path_raises_output_error(spark, awkward_dir, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(OutputError, match="cannot write"):
        trip_jobs.trip_positional_job(
            spark,
            awkward_dir,
            output_dir=f"{tmp_path}/file/out",
            limits=TreeLimits(0, 2, 1),
        )


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    rng = random.Random(11)
    files = {
        "cards.csv": [
            tables.CARD_HEADER,
            *(tables.make_card_line(rng) for _ in range(400)),
        ]
    }
    for name, columns in (
        ("train", tables.TRIP_COLUMNS),
        ("test", tables.UNLABELED_TRIP_COLUMNS),
    ):
        lines = [tables.make_trip_line(rng, columns) for _ in range(400)]
        files[f"{name}.csv"] = [",".join(columns), *lines]
    files["test.csv"].append("a broken line")
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines), encoding="utf-8")
    return folder


def run(spark, command_line):
    return cli.run_job(spark, cli.parse_arguments(command_line.split()))


@pytest.mark.parametrize(
    "command",
    [
        "fraud-weighted {}/cards.csv",
        "fraud-plain {}/cards.csv --fail-fast",
        "fraud-minibatch {}/cards.csv --epochs 2 --rate 0.01 --batch-size 64",
        "trip-indexed {}/train.csv --max-depth 1",
        "trip-positional {}/train.csv --max-depth 1",
    ],
)
def test_job_runs_on_csv_input(spark, csv_dir, tmp_path, command):
    result = run(
        spark,
        f"{command.format(csv_dir)} --output {tmp_path} --test-share 0.5 --seed 1",
    )
    # Only the indexed job drops trips with a missing store_and_fwd_flag.
    flags = [row[-2] for row in read_csv_rows(csv_dir / "train.csv")]
    n_dropped = flags.count("") if "indexed" in command else 0
    assert result.predictions.count() + n_dropped == result.counts["Rows read"] == 400
    assert (
        160
        < len(read_single_csv(tmp_path / "predictions")[1])
        == result.counts["Held-out rows"]
        < 240
    )


def test_cli_can_export_multiple_part_files(spark, awkward_dir, tmp_path):
    run(
        spark,
        f"trip-indexed {awkward_dir} --max-depth 0 --output {tmp_path} --no-single-file",
    )
    assert len(list_part_files(tmp_path / "predictions")) > 1


@pytest.mark.parametrize("job", ["trip-indexed", "trip-positional"])
def test_truncated_gzip_exits_with_single_line_error(
    spark, csv_dir, tmp_path, capsys, job
):
    # Truncate the gzip file to simulate corrupt input.
    compressed = gzip.compress((csv_dir / "train.csv").read_bytes())
    (tmp_path / "cut.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    assert cli.main(f"{job} {tmp_path}/cut.csv.gz --output {tmp_path}/out".split()) == 1
    (line,) = capsys.readouterr().err.splitlines()
    assert line.startswith("fitmill: cannot read") and "cut.csv.gz" in line


def test_rerun_overwrites_export_and_keeps_both_models(spark, csv_dir, tmp_path):
    for seed in (1, 2):
        options = f"--output {tmp_path} --max-depth 0 --seed {seed}"
        result = run(spark, f"trip-indexed {csv_dir}/train.csv {options}")
        assert (
            len(read_single_csv(tmp_path / "predictions")[1])
            == result.counts["Held-out rows"]
        )
        assert (
            float(read_report(tmp_path / "metrics")["RMSE"]) == result.metrics["RMSE"]
        )
    assert len(list(tmp_path.glob("runs/*/model"))) == 2


def test_equal_width_job_on_csv_input(spark, csv_dir, tmp_path, capsys):
    options = f"--output {tmp_path}/out --maxDepth 2 --numBins 4 --minSamples 20"
    command = f"trip-equal-width {csv_dir}/train.csv {csv_dir}/test.csv {options}"
    with pytest.raises(InputError, match="lacks trip_duration"):
        run(spark, command.replace("train.csv", "test.csv") + " --fail-fast")

    result = run(spark, command)
    header, lines = read_single_csv(tmp_path / "out" / "predictions")
    assert (header, len(lines)) == ("id,y_pred", 400)
    assert list(result.counts.values()) == [400, 0, 400, 1]
    leaves = [node for node in result.model.tree.values() if not node.split]
    assert {float(y_pred) for _, y_pred in lines} == {
        leaf.prediction for leaf in leaves
    }
    rmse = math.sqrt(sum(leaf.sse for leaf in leaves) / 400)
    assert read_report(tmp_path / "out" / "metrics")["Train RMSE"] == f"{rmse:.6f}"

    model_path = kept(tmp_path / "out", "model")
    assert (
        cli.main(
            f"trip-score {model_path} {csv_dir}/test.csv --output {tmp_path}/again".split()
        )
        == 0
    )
    _, rescored_lines = read_single_csv(tmp_path / "again" / "predictions")
    assert sorted(line[1:] for line in rescored_lines) == sorted(lines)

    before = snapshot_folder(tmp_path)
    assert cli.main(command.split()) == 1
    assert "exists already" in capsys.readouterr().err
    assert snapshot_folder(tmp_path) == before
