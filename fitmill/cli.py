"""CLI for the six end-to-end jobs and for saved-tree scoring: `python -m fitmill <job> ...`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from fitmill.errors import FitmillError, naming_unreadable_files
from fitmill.operators.minibatch import Schedule
from fitmill.operators.sampling import Holdout
from fitmill.operators.trees.growth import (
    EQUAL_WIDTH_PARAMS,
    QUANTILE_PARAMS,
    TreeLimits,
)
from fitmill.plans import fraud_jobs, trip_jobs
from fitmill.plans.reports import JobResult
from fitmill.plans.saved_models import score_with_saved_models
from fitmill.session import build_session
from fitmill.sources.files import load
from fitmill.sources.sinks import write_csv


class _Command(NamedTuple):
    """A job's entry point, its mapping of path arguments to tables, and its supported options."""

    run: Callable[..., JobResult]
    inputs: dict[str, str]
    holdout: bool = True
    schedule: bool = False
    limits: TreeLimits | None = None
    fail_fast: bool = False


_COMMANDS = {
    "fraud-weighted": _Command(
        fraud_jobs.run_weighted_job, {"source": "card_transactions"}
    ),
    "fraud-plain": _Command(
        fraud_jobs.run_plain_job, {"source": "card_lines"}, fail_fast=True
    ),
    "fraud-minibatch": _Command(
        fraud_jobs.run_minibatch_job, {"source": "card_transactions"}, schedule=True
    ),
    "trip-indexed": _Command(
        trip_jobs.run_indexed_job, {"source": "trips"}, limits=QUANTILE_PARAMS
    ),
    "trip-positional": _Command(
        trip_jobs.run_positional_job, {"source": "trip_lines"}, limits=QUANTILE_PARAMS
    ),
    "trip-equal-width": _Command(
        trip_jobs.run_equal_width_job,
        {"train": "trip_lines", "test": "unlabeled_trip_lines"},
        holdout=False,
        limits=EQUAL_WIDTH_PARAMS,
        fail_fast=True,
    ),
}


def _add_logging_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for all that the job writes"
    )
    parser.add_argument(
        "--single-file",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="write the predictions as one file (the default), or as parts from all tasks at once",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="show Spark's own log as well"
    )


def _add_command_arguments(parser: argparse.ArgumentParser, command: _Command) -> None:
    def add_option(*flags: str, default: float, description: str) -> None:
        help_text = f"{description} (default {default})"
        parser.add_argument(*flags, type=type(default), default=default, help=help_text)

    for name, table in command.inputs.items():
        parser.add_argument(
            name, help=f"CSV files, or a folder that holds {table}.parquet"
        )
    _add_logging_arguments(parser)
    parser.set_defaults(run=run_job)
    if command.holdout:
        add_option(
            "--test-share",
            default=Holdout.test_share,
            description="share of rows to hold out",
        )
        add_option(
            "--seed", default=Holdout.seed, description="seed of all random choices"
        )
    if command.schedule:
        add_option("--rate", default=Schedule.rate, description="learning rate")
        add_option(
            "--epochs",
            default=Schedule.epochs,
            description="passes over the training rows",
        )
        add_option(
            "--batch-size", default=Schedule.batch_size, description="rows per step"
        )
        add_option(
            "--shard-size",
            default=Schedule.shard_size,
            description="rows that train in sequence",
        )
    if tree_params := command.limits:
        add_option(
            "--max-depth",
            "--maxDepth",
            default=tree_params.max_depth,
            description="deepest level",
        )
        add_option(
            "--num-bins",
            "--numBins",
            default=tree_params.num_bins,
            description="bins per feature",
        )
        add_option(
            "--min-samples",
            "--minSamples",
            default=tree_params.min_samples,
            description="rows per leaf",
        )
    if command.fail_fast:
        parser.add_argument(
            "--fail-fast", action="store_true", help="stop if a file is refused"
        )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, defaulting to `sys.argv`."""
    parser = argparse.ArgumentParser(prog="fitmill")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, command in _COMMANDS.items():
        _add_command_arguments(
            subparsers.add_parser(name, help=command.run.__doc__.splitlines()[0]),
            command,
        )
    score_parser = subparsers.add_parser("trip-score", help=score_trips.__doc__)
    score_parser.add_argument(
        "model", help="the folder `model` of an earlier trip job's run"
    )
    score_parser.add_argument(
        "source", help="CSV files, or a folder that holds unlabeled_trips.parquet"
    )
    _add_logging_arguments(score_parser)
    score_parser.set_defaults(run=score_trips)
    return parser.parse_args(argv)


@naming_unreadable_files()
def score_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict trips with a saved model, without its training data."""
    scored_df = score_with_saved_models(
        args.model, load(spark, args.source, "unlabeled_trips")
    )
    predictions_df = scored_df.select("variant", "id", "y_pred")
    write_csv(
        predictions_df, f"{args.output}/predictions", single_file=args.single_file
    )


def run_job(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Load the inputs specified in `args` and run the selected job."""
    command = _COMMANDS[args.job]
    options = {"output_dir": args.output, "single_file": args.single_file}
    if command.holdout:
        options["holdout"] = Holdout(args.test_share, args.seed)
    if command.schedule:
        options["schedule"] = Schedule(
            args.rate, args.epochs, args.batch_size, args.seed, args.shard_size
        )
    if command.limits:
        options["limits"] = TreeLimits(args.max_depth, args.num_bins, args.min_samples)
    if command.fail_fast:
        options["fail_fast"] = args.fail_fast
    inputs = [
        load(spark, getattr(args, name), table)
        for name, table in command.inputs.items()
    ]
    return command.run(*inputs, **options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its reports. Return exit status 1 on a `FitmillError`."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(message)s", stream=sys.stdout)
    logging.getLogger("fitmill").setLevel(logging.INFO)
    spark = build_session(f"fitmill {args.job}")
    if not args.verbose:
        spark.sparkContext.setLogLevel("OFF")
    try:
        args.run(spark, args)
    except FitmillError as error:
        print(f"fitmill: {error}", file=sys.stderr)
        return 1
    return 0
