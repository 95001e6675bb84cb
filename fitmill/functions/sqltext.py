"""Helpers for writing wide expressions as SQL text.

Every column operator costs several calls from Python into the JVM. An expression over thirty
features is therefore built as one string and handed over once.
"""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def identifier(name: str) -> str:
    """A column name, quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """A number as a SQL double, with every digit."""
    return f"double('{float(value)!r}')"


def constant(values: list[Any], element_type: str) -> Column:
    """A list of numbers, texts, lists or dicts as one array literal.

    Generated code refers to such an array instead of spelling it out, so the same compiled code
    serves every model.
    """
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def to_double_array(columns: Iterable[str]) -> Column:
    """The given columns, in order, as one array of doubles."""
    return expr(
        f"array({', '.join(f'double({identifier(name)})' for name in columns)})"
    )
