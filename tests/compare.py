"""Helpers for order-insensitive table comparison and for running reference SQL in DuckDB."""

import importlib
import math
import pkgutil
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fitmill import plans, streaming
from fitmill.equivalent_sql import load_equivalent_sql

REFERENCE_SQL = load_equivalent_sql()


def find_query(name):
    """Look up a job or report function by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if query := getattr(importlib.import_module(module.name), name, None):
                return query
    raise LookupError(name)


def run_sql(data_dir, statement) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value + 0.0:.6e}"
    return repr(value)


def _sorted_rows(table):
    rows = zip(*table.to_pydict().values())
    is_float = [dtype == pa.float64() for dtype in table.schema.types]
    sort_columns = sorted(range(table.num_columns), key=is_float.__getitem__)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_columns])


def _same(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result, data_dir, name):
    assert_same_rows(result, run_sql(data_dir, REFERENCE_SQL[name]))
