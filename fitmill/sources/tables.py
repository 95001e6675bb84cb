"""Schemas and readers for the input tables. Table `t` is stored at `<data_dir>/t.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from fitmill.layouts import CARD_FEATURES, COORDINATES

_CARD_FEATURES_DDL = ", ".join(f"{name} double" for name in CARD_FEATURES)
_COORDINATES_DDL = ", ".join(f"{name} double" for name in COORDINATES)
_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "card_transactions": f"txn_id bigint, time_s double, {_CARD_FEATURES_DDL}, class int",
    "trips": (
        "id string, vendor_id bigint, pickup_datetime timestamp_ntz, "
        f"dropoff_datetime timestamp_ntz, passenger_count int, {_COORDINATES_DDL}, "
        "store_and_fwd_flag string, trip_duration int"
    ),
    "unlabeled_trips": (
        "id string, vendor_id bigint, pickup_datetime timestamp_ntz, "
        f"passenger_count int, {_COORDINATES_DDL}, store_and_fwd_flag string, sent_at timestamp_ntz"
    ),
    "card_lines": _LINES_SCHEMA,
    "trip_lines": _LINES_SCHEMA,
    "unlabeled_trip_lines": _LINES_SCHEMA,
    "fraud_scores": "txn_id bigint, run_name string, margin double, scored_at timestamp_ntz",
    "trip_estimates": "id string, run_name string, estimate double, scored_at timestamp_ntz",
    "linear_weights": "model_name string, term string, weight double",
    "tree_nodes": (
        "tree_name string, node_no bigint, feature int, threshold double, prediction double"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a file or directory. The explicit schema avoids a job to read footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, processing new files regardless of their age."""
    # By default Spark skips files a week older than the newest, which can affect moved files.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))
