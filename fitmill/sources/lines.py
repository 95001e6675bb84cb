"""Helpers for CSV files stored as a table of lines: (file_name, line_no, line).

A file's header is its lowest-numbered line. Every line that differs from the header is a data
line, so a header repeated mid-file is dropped too. Per-file metadata is joined to the lines.
Lines are never grouped by file, to avoid skew: a single archive may contain most of them.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, transform

from fitmill.errors import InputError
from fitmill.functions.csv import split_fields
from fitmill.functions.sqltext import constant
from fitmill.functions.text import header_name
from fitmill.operators.frames import repartition_small_input
from fitmill.operators.joins import LookupTable

log = logging.getLogger(__name__)

LINE_KEY = ("file_name", "line_no")

_MAX_LOGGED_REJECTIONS = 20


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `header`.

    An upper bound on header position is computed from the line numbers alone. That predicate is
    pushed down to the scan, which then skips the text of nearly all other lines.
    """
    first_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("first"))
    candidates = lines.where(
        col("line_no") <= first_line_nos.agg(F.max("first")).scalar()
    )
    return candidates.groupBy("file_name").agg(
        min_by("line", "line_no").alias("header")
    )


def build_file_lookup(file_metadata: DataFrame) -> LookupTable:
    """Materialize per-file metadata as a lookup table keyed by `file_name`."""
    return LookupTable.of(file_metadata, "file_name")


def get_data_lines(lines: DataFrame, file_lookup: LookupTable) -> DataFrame:
    """Return the data lines of the files in `file_lookup`, joined with their file metadata."""
    return (
        file_lookup.attach_to(repartition_small_input(lines))
        .where("line <> header")
        .drop("header")
    )


def resolve_columns(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each file's `header` and the 0-based `positions` of the required columns.

    Each column resolves to the first matching field, ignoring case, padding and quoting. A column
    that is not found has a null position and is listed in `missing`.
    """
    required_names = constant(list(required), "string")
    header_names = transform(split_fields("header"), header_name)
    return (
        get_file_headers(lines)
        .withColumns({"names": header_names, "wanted": required_names})
        .selectExpr(
            "file_name",
            "header",
            "transform(wanted, name -> int(nullif(array_position(names, name), 0)) - 1) positions",
            "array_except(wanted, names) AS missing",
        )
    )


@dataclass(frozen=True)
class ScanResult:
    """A reader's output: the parsed records in `rows` and the rejected files in `refused`.

    `refused` has the columns `file_name` and `problem`.
    """

    rows: DataFrame
    refused: DataFrame


def report_rejected_files(rejected_files: DataFrame, fail_fast: bool) -> None:
    """Log the first few rejected files, or raise `InputError` on the first one if `fail_fast`."""
    for file_name, reason in rejected_files.orderBy("file_name").take(
        _MAX_LOGGED_REJECTIONS
    ):
        if fail_fast:
            raise InputError(f"{file_name}: {reason}")
        log.warning("refused %s: %s", file_name, reason)
