"""Ingest raw CSV files and track every line that could not be parsed."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    hour,
    lit,
    map_from_arrays,
    weekday,
)

from fitmill.functions.sqltext import constant
from fitmill.functions.times import parse_any_time, parse_standard_time
from fitmill.operators.frames import (
    with_columns_once,
    repartition_small_input,
    union_all,
)
from fitmill.sources import trip_files
from fitmill.sources.card_files import read_card_files, validate_card_files
from fitmill.sources.inference import infer_schemas
from fitmill.sources.lines import (
    ScanResult,
    get_data_lines,
    build_file_lookup,
    resolve_columns,
)
from fitmill.sources.sinks import write_table
from fitmill.sources.tables import read_table
from fitmill.sources.trip_files import (
    LABELED_COLUMNS,
    UNLABELED_COLUMNS,
    is_kept,
    with_fields,
)
from fitmill.workspace import resolve_output_folder, run_concurrently

_REQUIRED_COLUMNS = {
    "trip_lines": LABELED_COLUMNS,
    "unlabeled_trip_lines": UNLABELED_COLUMNS,
}


def _query_and_union_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    query: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Call `query(df, name)` for each table and union the results, adding the name as `source`."""

    def query_table(table: str) -> DataFrame:
        result_df = query(read_table(spark, data_dir, table), table)
        return result_df.select(lit(table).alias("source"), "*")

    return union_all(
        run_concurrently(spark, *(partial(query_table, table) for table in tables))
    )


def _record_rejections_and_get_rows(
    scan: ScanResult, output_dir: str | None
) -> DataFrame:
    """Record rejected files in the `refused_files` table and return the accepted rows."""
    write_table(
        scan.refused,
        f"{resolve_output_folder(scan.rows.sparkSession, output_dir)}/refused_files",
    )
    return scan.rows


def card_scan_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Read transactions from the card files that contain no malformed lines.

    Rejected files are recorded in `refused_files`. With `fail_fast`, the first one raises an error.
    """
    lines_df = read_table(spark, data_dir, "card_lines")
    return _record_rejections_and_get_rows(
        read_card_files(lines_df, fail_fast), output_dir
    )


def card_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which card files pass strict validation and where the others fail."""
    return validate_card_files(read_table(spark, data_dir, "card_lines"))


def trip_scan_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labelled trip lines by position into eight features, skipping malformed lines."""
    return trip_files.read_by_position(read_table(spark, data_dir, "trip_lines")).rows


def trip_scan_labeled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Parse labelled trip lines by column name into ten features and a label.

    Files with missing columns are recorded in `refused_files`, or raise an error with `fail_fast`.
    """
    lines_df = read_table(spark, data_dir, "trip_lines")
    return _record_rejections_and_get_rows(
        trip_files.read_labeled(lines_df, fail_fast), output_dir
    )


def trip_scan_unlabeled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Like `trip_scan_labeled`, but parse unlabelled trips into an id and the ten features."""
    lines_df = read_table(spark, data_dir, "unlabeled_trip_lines")
    return _record_rejections_and_get_rows(
        trip_files.read_unlabeled(lines_df, fail_fast), output_dir
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each input file from all of its values."""
    tables = ("card_lines", *_REQUIRED_COLUMNS)
    return _query_and_union_tables(
        spark, data_dir, tables, lambda lines_df, _: infer_schemas(lines_df)
    )


def csv_resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns' positions in each trip file and whether all are present."""

    def get_column_positions(lines_df: DataFrame, table: str) -> DataFrame:
        required_columns = list(_REQUIRED_COLUMNS[table])
        position_by_name = map_from_arrays(
            constant(required_columns, "string"), "positions"
        )
        return resolve_columns(lines_df, required_columns).select(
            "file_name",
            explode(position_by_name).alias("column_name", "field_no"),
            expr("size(missing) = 0 AS file_ok"),
        )

    return _query_and_union_tables(
        spark, data_dir, _REQUIRED_COLUMNS, get_column_positions
    )


def trip_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every line rejected by the by-name readers to `quarantine`, with the reason."""

    def get_rejected_lines(lines_df: DataFrame, table: str) -> DataFrame:
        return trip_files.get_rejected_lines_by_name(lines_df, _REQUIRED_COLUMNS[table])

    rejected_df = _query_and_union_tables(
        spark, data_dir, _REQUIRED_COLUMNS, get_rejected_lines
    )
    return write_table(
        rejected_df, f"{resolve_output_folder(spark, output_dir)}/quarantine"
    )


def trip_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file accepted by the positional reader, by-name reader, both or neither."""
    lines_df = read_table(spark, data_dir, "trip_lines")
    file_lookup = build_file_lookup(resolve_columns(lines_df, LABELED_COLUMNS))
    fields_df = with_fields(
        file_lookup.attach_to(repartition_small_input(lines_df))
    ).selectExpr(
        "file_name", "fields", "positions", "missing", "line <> header AS is_data"
    )
    positional_df = trip_files.parse_by_position(fields_df).select(
        *fields_df.columns, is_kept().alias("positional")
    )
    parsed_df = trip_files.parse_by_name(positional_df, LABELED_COLUMNS).withColumn(
        "by_name", is_kept()
    )
    return parsed_df.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(NOT is_data) AS n_header_lines"),
        expr("count_if(is_data AND positional) AS n_positional"),
        expr("count_if(is_data AND by_name) AS n_by_name"),
        expr("count_if(is_data AND positional AND by_name) AS n_both"),
        expr("count_if(is_data AND NOT positional AND NOT by_name) AS n_neither"),
    )


def pickup_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw pickup time in strict and lenient mode, and extract its hour and weekday."""
    lines_df = read_table(spark, data_dir, "trip_lines")
    file_lookup = build_file_lookup(resolve_columns(lines_df, ["pickup_datetime"]))
    raw_times_df = (
        with_fields(get_data_lines(lines_df, file_lookup))
        .selectExpr("file_name", "line_no", "get(fields, positions[0]) AS text")
        .where("text IS NOT NULL")
    )
    strict_df = with_columns_once(
        raw_times_df, {"strict_time": parse_standard_time("text")}
    )
    parsed_df = strict_df.withColumn(
        "lenient_time", coalesce("strict_time", parse_any_time("text"))
    )
    return parsed_df.drop("text").withColumns(
        {"pickup_hour": hour("lenient_time"), "pickup_weekday": weekday("lenient_time")}
    )
