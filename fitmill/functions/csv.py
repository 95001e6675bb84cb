"""Split CSV lines into fields and quote fields for export.

Fields are comma-separated. A field that starts with a quote may contain commas, `""` inside it is
an escaped quote, text after the closing quote is kept, and an unclosed quote extends to the end of
the line. `from_csv` is unsuitable because it requires a fixed field count and treats empty fields
as missing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, replace, when

from fitmill.functions.numbers import NUMBER_PATTERN
from fitmill.functions.sqltext import identifier
from fitmill.functions.text import WHITESPACE_PATTERN

# Matches a comma and the following field. Group 1 is the quoted part and group 2 the rest.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?+)?+([^,]*+)'

# Matches lines with no embedded commas or quotes, where stripping quotes preserves the fields.
_REDUNDANT_QUOTES_PATTERN = r'\A(?:(?:"[^",]*+(?:"|\z))?+[^",]*+(?:,|\z))*+\z'

# Fast path: covers nearly all numbers and is much cheaper to match, so it is tried first.
_PLAIN_NUMBER_PATTERN = r"-?+\d++\.?+\d*+"


def _strip_quotes_sql(line: str) -> str:
    return rf"""CASE WHEN NOT contains({line}, '"') THEN {line}
                     WHEN {line} RLIKE r'{_REDUNDANT_QUOTES_PATTERN}' THEN replace({line}, '"') END"""


def strip_redundant_quotes(column: str) -> Column:
    """Strip all quotes from a line, or return null if that would change its fields."""
    return expr(_strip_quotes_sql(identifier(column)))


def split_fields(column: str) -> Column:
    """Split a line into unquoted fields. An empty line returns an empty array."""
    line = identifier(column)
    regex_split_sql = f"""zip_with(
        regexp_extract_all(',' || {line}, r'{_FIELD_PATTERN}', 1),
        regexp_extract_all(',' || {line}, r'{_FIELD_PATTERN}', 2),
        (quoted, rest) -> replace(quoted, '""', '"') || rest)"""
    fields_sql = f"coalesce(split({_strip_quotes_sql(line)}, ','), {regex_split_sql})"
    return expr(f"if({line} = '', array(), {fields_sql})")


def is_numeric_line(column: str, min_fields: int) -> Column:
    """Check that a line has at least `min_fields` fields, all numeric, without splitting it."""
    plain_pattern, general_pattern = (
        rf"{number}(?:,{number}){{{min_fields - 1},}}+\z"
        for number in (_PLAIN_NUMBER_PATTERN, NUMBER_PATTERN)
    )
    return (
        strip_redundant_quotes(column)
        .rlike(rf"\A(?:{plain_pattern}|{general_pattern})")
        .eqNullSafe(True)
    )


def split_numbers(column: str) -> Column:
    """Parse a line that satisfies `is_numeric_line` into an array of doubles."""
    line = identifier(column)
    # The cast handles ASCII padding, but not other whitespace or a signed nan.
    cleaned_sql = rf"""
        if(length({line}) = octet_length({line})
             AND NOT contains({line}, 'n') AND NOT contains({line}, 'N'),
           replace({line}, '"'),
           regexp_replace(replace({line}, '"'), r'{WHITESPACE_PATTERN}|[+-](?=[nN])', ''))"""
    return expr(f"try_cast(split({cleaned_sql}, ',') AS ARRAY<DOUBLE>)")


def quote_if_needed(text: Column) -> Column:
    """Format text as a CSV field, quoting it only when needed to round-trip."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'\A"|[,\r\n]'), quoted).otherwise(text)
