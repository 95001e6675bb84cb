"""Infer the schemas of many CSV files at once, without sampling.

Inferring a type for every value is slow, so each line is first canonicalized: values in common
formats are replaced with a placeholder of the same type. A file has few distinct canonical lines,
and only those are split into fields for type inference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    substr,
    when,
)

from fitmill.functions.csv import split_fields, strip_redundant_quotes
from fitmill.functions.numbers import parse_number
from fitmill.functions.sqltext import constant
from fitmill.functions.text import trim_whitespace
from fitmill.functions.times import parse_standard_time
from fitmill.sources.lines import get_data_lines, get_file_headers, build_file_lookup

# Ordered from narrowest to widest. The three numeric types widen from int to bigint to double.
_TYPES = ["int", "bigint", "double", "timestamp", "string"]
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_TYPES))

# Patterns and placeholders for unambiguous types. A short integer becomes "0", a decimal "0.", and
# a word or slash-separated date "0" plus a letter or slash. A timestamp keeps only its format.
# Capturing groups are never possessive: Java would retain the capture from a failed match attempt.
_VALUE_PATTERN = r"-?+\d{1,9}+(?:(\.)\d*+|(/)[^,]*+)?|(?!(?i:nan|inf))([a-zA-Z])[^,]*+"
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[012])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[012])-(?:29|30)|(?:0[13578]|1[02])-31"
_TIMESTAMP_PATTERN = (
    rf"[12]\d\d\d-(?:{_MONTH_DAY_PATTERN}) (?:[01]\d|2[0-3]):[0-5]\d(?:(:)[0-5]\d)?"
)
_CANONICAL_REPLACEMENTS = {
    _VALUE_PATTERN: "0$1$2$3",
    _TIMESTAMP_PATTERN: r"2000-1-1 0:0$1\0",
}


def _canonicalize_line(column: str) -> Column:
    """Replace fields with same-type placeholders. Lines that need their quotes are unchanged."""
    canonical = concat(lit(","), strip_redundant_quotes(column))
    for pattern, replacement in _CANONICAL_REPLACEMENTS.items():
        canonical = regexp_replace(
            canonical, f",(?:{pattern})(?![^,])", f",{replacement}"
        )
    return coalesce(substr(canonical, lit(2)), column)


def _infer_type_index(column: str) -> Column:
    """Return the `_TYPES` index of the narrowest type for a trimmed value, or null if empty."""
    value = col(column)
    int_value = when(value.rlike(r"\A[+-]?+\d++\z"), value.try_cast("bigint"))
    return (
        when(int_value.between(-(2**31), 2**31 - 1), _INT)
        .when(isnotnull(int_value), _BIGINT)
        .when(isnotnull(parse_number(column)), _DOUBLE)
        .when(isnotnull(parse_standard_time(column)), _TIMESTAMP)
        .when(value != "", _STRING)
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, non-empty value count and inferred type of each column in each file."""
    file_lookup = build_file_lookup(get_file_headers(lines))
    type_stats = (
        get_data_lines(lines, file_lookup)
        .groupBy("file_name", _canonicalize_line("line").alias("shape"))
        .agg(count("*").alias("n_lines"))
        .select("*", posexplode(split_fields("shape")).alias("field_no", "field"))
        .groupBy("file_name", "field_no", "field")
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn("value", trim_whitespace(col("field")))
        .withColumn("type", _infer_type_index("value"))
        .groupBy("file_name", "field_no")
        .agg(
            expr("sum(n_lines) FILTER (WHERE type IS NOT NULL) AS n_values"),
            expr("min(type) AS narrowest"),
            expr("max(type) AS widest"),
        )
    )
    header_fields = file_lookup.rows.select(
        "file_name", posexplode(split_fields("header")).alias("field_no", "column_name")
    )
    common_type = expr(
        f"if(widest <= {_DOUBLE} OR narrowest = widest, widest, {_STRING})"
    )
    return header_fields.join(type_stats, ["file_name", "field_no"], "left").select(
        *header_fields.columns,
        expr("nvl(n_values, 0) AS n_values"),
        constant(_TYPES, "string")[common_type].alias("inferred_type"),
    )
