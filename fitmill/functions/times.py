"""Parse strings as timezone-naive timestamps, regardless of the session time zone.

A regex validates the format and Spark's cast validates the date and time values. Unlike trying
each format in turn, this avoids throwing an exception for every format that does not match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fitmill.functions.sqltext import identifier
from fitmill.functions.text import WHITESPACE_PATTERN

# Supported formats: Y-M-D h:m:s (standard), Y-M-D h:m, M/D/Y h:m:s and M/D/Y h:m.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_PART_PATTERN = r"\d\d?+"
_DASHED_DATE_PATTERN = rf"{_YEAR_PATTERN}-{_PART_PATTERN}-{_PART_PATTERN}"
_TIME_WITH_SECONDS_PATTERN = rf"{_PART_PATTERN}:{_PART_PATTERN}:{_PART_PATTERN}"
_TIME_PATTERN = rf"{_PART_PATTERN}:{_PART_PATTERN}(?::{_PART_PATTERN})?+"

_CASTABLE_PATTERN = rf"\A{_DASHED_DATE_PATTERN} {_TIME_WITH_SECONDS_PATTERN}\z"

# Each format is a (pattern, replacement) pair that normalizes the string for casting.
_STANDARD_FORMAT = (
    rf"\A({_DASHED_DATE_PATTERN}){WHITESPACE_PATTERN}++({_TIME_WITH_SECONDS_PATTERN})\z",
    "$1 $2",
)
_DASHED_FORMAT = (
    rf"\A{WHITESPACE_PATTERN}*+({_DASHED_DATE_PATTERN}){WHITESPACE_PATTERN}++({_TIME_PATTERN}){WHITESPACE_PATTERN}*+\z",
    "$1 $2",
)
_SLASHED_FORMAT = (
    rf"\A{WHITESPACE_PATTERN}*+({_PART_PATTERN})/({_PART_PATTERN})/({_YEAR_PATTERN}){WHITESPACE_PATTERN}++({_TIME_PATTERN}){WHITESPACE_PATTERN}*+\z",
    "$3-$1-$2 $4",
)


def _parse(column: str, *formats: tuple[str, str]) -> Column:
    text = identifier(column)
    when_clauses = " ".join(
        f"WHEN {text} RLIKE r'{pattern}' THEN regexp_replace({text}, r'{pattern}', '{replacement}')"
        for pattern, replacement in formats
    )
    normalized_sql = (
        f"CASE WHEN {text} RLIKE r'{_CASTABLE_PATTERN}' THEN {text} {when_clauses} END"
    )
    return expr(f"try_cast({normalized_sql} AS TIMESTAMP_NTZ)")


def parse_standard_time(column: str) -> Column:
    """Parse `Y-M-D h:m:s` without trimming. Return null for malformed or invalid timestamps."""
    return _parse(column, _STANDARD_FORMAT)


def parse_any_time(column: str) -> Column:
    """Trim and parse any supported format, or return null. Slash dates are month-first."""
    return _parse(column, _DASHED_FORMAT, _SLASHED_FORMAT)
