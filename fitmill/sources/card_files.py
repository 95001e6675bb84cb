"""Strict reader for card files: a single malformed line rejects the entire file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string

from fitmill.functions.csv import is_numeric_line, split_numbers
from fitmill.layouts import CARD_FEATURES
from fitmill.operators.frames import with_columns_once, repartition_small_input
from fitmill.operators.joins import LookupTable
from fitmill.sources.lines import (
    ScanResult,
    report_rejected_files,
    get_data_lines,
    get_file_headers,
    build_file_lookup,
)

# Card fields in positional order. Header names and extra trailing numbers are ignored.
CARD_FIELDS = ("time_s", *CARD_FEATURES, "class")


def _with_numeric_check(lines: DataFrame) -> DataFrame:
    return with_columns_once(
        lines, {"numeric": is_numeric_line("line", len(CARD_FIELDS))}
    )


def validate_card_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts, first malformed line number and acceptance flag."""
    is_malformed = "line <> header AND NOT numeric"
    return (
        _with_numeric_check(
            build_file_lookup(get_file_headers(lines)).attach_to(
                repartition_small_input(lines)
            )
        )
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(line = header) AS n_header_lines"),
            expr(f"count_if({is_malformed}) AS n_bad_lines"),
            expr(f"min(line_no) FILTER (WHERE {is_malformed}) AS first_bad_line_no"),
        )
        .selectExpr("*", "n_bad_lines = 0 AS accepted")
    )


def screen_card_files(lines: DataFrame) -> LookupTable:
    """Build a per-file lookup of `header` and `bad_line_no` (first malformed line, or null)."""
    headers = build_file_lookup(get_file_headers(lines))
    non_numeric_lines = headers.attach_to(
        _with_numeric_check(repartition_small_input(lines)).where("NOT numeric")
    )
    malformed_by_file = non_numeric_lines.where("line <> header").groupBy("file_name")
    first_malformed = malformed_by_file.agg(F.min("line_no").alias("bad_line_no"))
    return build_file_lookup(headers.rows.join(first_malformed, "file_name", "left"))


def read_screened_files(lines: DataFrame, file_lookup: LookupTable) -> DataFrame:
    """Parse the files that passed validation into `file_name`, `line_no` and `CARD_FIELDS`."""
    valid_lines = get_data_lines(lines, file_lookup.where("bad_line_no IS NULL"))
    return with_columns_once(
        valid_lines, {"numbers": split_numbers("line")}
    ).selectExpr(
        "file_name",
        "line_no",
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(CARD_FIELDS)),
    )


def read_card_files(lines: DataFrame, fail_fast: bool = False) -> ScanResult:
    """Read the files in which every data line has at least 31 fields, all numeric.

    NaN and infinities count as numeric. With `fail_fast`, an invalid file raises `InputError`.
    """
    file_lookup = screen_card_files(lines)
    reason = format_string(
        f"line %d is not a row of {len(CARD_FIELDS)} numbers", "bad_line_no"
    )
    rejected_files = file_lookup.rows.dropna().select(
        "file_name", reason.alias("problem")
    )
    report_rejected_files(rejected_files, fail_fast)
    return ScanResult(read_screened_files(lines, file_lookup), rejected_files)
