"""Parse numbers from strings and check for finite values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fitmill.functions.sqltext import identifier
from fitmill.functions.text import WHITESPACE_PATTERN, WHITESPACE_CHARACTERS

# A number in a CSV field: 7, 5., .5, 1e-3, nan, inf or infinity, optionally signed and padded.
NUMBER_PATTERN = (
    rf"{WHITESPACE_PATTERN}*+[+-]?+"
    r"(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan|infinity|inf))"
    rf"{WHITESPACE_PATTERN}*+"
)


def has_only_numeric_characters(columns: Sequence[str]) -> Column:
    """Check that the columns contain only digits, dots and minus signs (the common case)."""
    columns_sql = ", ".join(map(identifier, columns))
    return expr(rf"concat({columns_sql}) RLIKE r'\A[-.0123456789]*+\z'")


def parse_number(column: str, fast_path_col: str | None = None) -> Column:
    """Parse a string column as a double, returning null for non-numeric values.

    A plain cast would accept `1d` and `0x1p3`, and reject `-nan` and non-breaking spaces. It is
    sufficient where `fast_path_col`, computed by `has_only_numeric_characters`, is true.
    """
    text = identifier(column)
    return expr(rf"""
        CASE WHEN {identifier(fast_path_col) if fast_path_col else "false"} THEN try_cast({text} AS DOUBLE)
             WHEN {text} RLIKE r'\A{NUMBER_PATTERN}\z'
               THEN nvl(try_cast(btrim({text}, '{WHITESPACE_CHARACTERS}') AS DOUBLE), double('nan'))
        END""")


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if no column is null, NaN or infinite; otherwise false or null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    checks = (f"abs(double({identifier(name)})) < double('inf')" for name in columns)
    return expr(" AND ".join(checks))
