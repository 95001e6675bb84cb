"""Permissive readers for trip files, resolving columns by position or by name.

Both assign each line a `status`: `STATUS_KEPT`, or the first applicable rejection reason.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fitmill.functions.csv import split_fields
from fitmill.functions.numbers import has_only_numeric_characters, parse_number
from fitmill.functions.times import parse_any_time, parse_standard_time
from fitmill.layouts import (
    CONTINUOUS_FEATURES,
    COORDINATES,
    TREE_FEATURES,
    TRIP_MEASURES,
)
from fitmill.operators.frames import with_columns_once
from fitmill.operators.trips import (
    FLAG_COLUMN,
    with_continuous_features,
    with_tree_features,
)
from fitmill.sources.lines import (
    LINE_KEY,
    ScanResult,
    report_rejected_files,
    get_data_lines,
    get_file_headers,
    build_file_lookup,
    resolve_columns,
)

STATUS_KEPT = "kept"

# Field index of each column for the positional reader. Field 3, the dropoff time, is not read.
FIELD_POSITIONS = {
    "id": 0,
    "vendor_id": 1,
    "pickup_datetime": 2,
    "passenger_count": 4,
    "pickup_longitude": 5,
    "pickup_latitude": 6,
    "dropoff_longitude": 7,
    "dropoff_latitude": 8,
    FLAG_COLUMN: 9,
    "trip_duration": 10,
}

# Columns that the name-based reader requires in training files and in scoring files.
_SHARED_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "passenger_count",
    *COORDINATES,
    FLAG_COLUMN,
)
LABELED_COLUMNS = (*_SHARED_COLUMNS, "trip_duration")
UNLABELED_COLUMNS = ("id", *_SHARED_COLUMNS)


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a `fields` column, unless that column already exists."""
    if "fields" in lines.columns:
        return lines
    return with_columns_once(lines, {"fields": split_fields("line")})


def _parse(
    lines: DataFrame,
    positions: Mapping[str, int | str],
    parse_time: Callable[[str], Column],
) -> DataFrame:
    """Add `status` and the typed columns at `positions` (field indexes or SQL expressions)."""
    numeric_cols = [
        name for name in positions if name in (*TRIP_MEASURES, "trip_duration")
    ]
    raw_exprs = {
        name: expr(f"get(fields, {position})") for name, position in positions.items()
    }
    last_position = f"greatest({', '.join(map(str, positions.values()))})"
    raw_exprs["is_short"] = expr(f"size(fields) <= {last_position}")
    typed_exprs = {name: parse_number(name, "is_plain") for name in numeric_cols}
    typed_exprs["pickup_datetime"] = parse_time("pickup_datetime")
    raw = with_fields(lines).withColumns(raw_exprs)
    parsed = with_columns_once(
        raw.withColumn("is_plain", has_only_numeric_characters(numeric_cols)),
        typed_exprs,
    )
    status = expr(f"""
        CASE WHEN is_short THEN 'short_line'
             WHEN pickup_datetime IS NULL THEN 'bad_time'
             WHEN {" OR ".join(f"{name} IS NULL" for name in numeric_cols)} THEN 'bad_number'
             ELSE '{STATUS_KEPT}' END""")
    return parsed.withColumn("status", status)


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Add `status`, `id`, `label` and `CONTINUOUS_FEATURES`, parsing each line independently."""
    return with_continuous_features(_parse(lines, FIELD_POSITIONS, parse_standard_time))


def parse_by_name(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add `status` and `TREE_FEATURES` to lines joined with the output of `resolve_columns`."""
    positions = {name: f"positions[{i}]" for i, name in enumerate(required)}
    status = expr(f"""
        CASE WHEN size(missing) > 0 THEN 'missing_column'
             WHEN distance_km IS NULL AND status = '{STATUS_KEPT}' THEN 'no_distance'
             ELSE status END""")
    return with_tree_features(_parse(lines, positions, parse_any_time)).withColumn(
        "status", status
    )


def is_kept() -> Column:
    """Return a predicate that is true for valid parsed lines."""
    return expr(f"status = '{STATUS_KEPT}'")


@dataclass(frozen=True)
class TripScanResult(ScanResult):
    """A scan result with all data lines, valid or not, in `parsed`. Caching it benefits `rows`."""

    parsed: DataFrame

    @classmethod
    def of(
        cls, lines: DataFrame, columns: Sequence[str], rejected_files: DataFrame
    ) -> Self:
        parsed = lines.select(*LINE_KEY, *columns, is_kept().alias("is_kept"))
        return cls(parsed.where("is_kept").drop("is_kept"), rejected_files, parsed)

    def count_lines(self) -> tuple[int, int]:
        """Return the counts of valid and rejected data lines."""
        return tuple(
            self.parsed.selectExpr("count_if(is_kept)", "count_if(NOT is_kept)").first()
        )


def read_by_position(lines: DataFrame) -> TripScanResult:
    """Read valid data lines as labeled examples. Headers are ignored, so no file is rejected."""
    parsed = parse_by_position(
        get_data_lines(lines, build_file_lookup(get_file_headers(lines)))
    )
    rejected_files = lines.limit(0).selectExpr("file_name", "'' AS problem")
    return TripScanResult.of(
        parsed, ["id", *CONTINUOUS_FEATURES, "label"], rejected_files
    )


def get_rejected_lines_by_name(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the lines rejected by the name-based reader, with the raw `line` and the `reason`."""
    parsed = parse_by_name(
        get_data_lines(lines, build_file_lookup(resolve_columns(lines, required))),
        required,
    )
    return parsed.where(~is_kept()).selectExpr(*LINE_KEY, "line", "status AS reason")


def _read_by_name(
    lines: DataFrame,
    required: Sequence[str],
    output_cols: Sequence[str],
    fail_fast: bool,
) -> TripScanResult:
    file_lookup = build_file_lookup(resolve_columns(lines, required))
    rejected_files = file_lookup.rows.where("size(missing) > 0").selectExpr(
        "file_name", "'the header lacks ' || array_join(missing, ', ') AS problem"
    )
    report_rejected_files(rejected_files, fail_fast)
    return TripScanResult.of(
        parse_by_name(get_data_lines(lines, file_lookup), required),
        output_cols,
        rejected_files,
    )


def read_labeled(lines: DataFrame, fail_fast: bool = False) -> TripScanResult:
    """Read `TREE_FEATURES` and `label` for completed trips, in any column order and time format.

    A file missing a required column is rejected, or raises `InputError` if `fail_fast` is set.
    """
    return _read_by_name(lines, LABELED_COLUMNS, [*TREE_FEATURES, "label"], fail_fast)


def read_unlabeled(lines: DataFrame, fail_fast: bool = False) -> TripScanResult:
    """Like `read_labeled`, but return the unmodified `id` and `TREE_FEATURES` of trips to score."""
    return _read_by_name(lines, UNLABELED_COLUMNS, ["id", *TREE_FEATURES], fail_fast)
