"""Whitespace trimming, header normalization and two parsers for boolean flags."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, translate

from fitmill.functions.sqltext import identifier

# Unicode whitespace, including tabs and non-breaking spaces, as a regex and as literal characters.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WHITESPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only strips spaces."""
    return btrim(text, lit(WHITESPACE_CHARACTERS))


def header_name(field: Column) -> Column:
    """Normalize a header field for column name matching: trim it and lowercase A to Z."""
    # Required names are ASCII. The Kelvin sign is the only other letter that lowercases to ASCII.
    return translate(
        trim_whitespace(field),
        string.ascii_uppercase + "\N{KELVIN SIGN}",
        string.ascii_lowercase + "k",
    )


def _matches_any_sql(flag: str, alternatives: str) -> str:
    return rf"{flag} RLIKE r'(?iu)\A{WHITESPACE_PATTERN}*+(?:{alternatives}){WHITESPACE_PATTERN}*+\z'"


def flag_is_yes(column: str) -> Column:
    """Return 1.0 for Y, ignoring case and padding, and 0.0 for anything else, including null."""
    flag = identifier(column)
    return expr(f"if({flag} <> 'N' AND {_matches_any_sql(flag, 'Y')}, 1D, 0D)")


def flag_not_falsy(column: str) -> Column:
    """Return 0.0 for null, N, 0, FALSE or an empty string, ignoring case and padding; else 1.0."""
    flag = identifier(column)
    return expr(
        f"if({flag} <> 'N' AND NOT {_matches_any_sql(flag, 'N|0|FALSE|')}, 1D, 0D)"
    )
