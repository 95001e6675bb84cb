"""DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill import storage
from fitmill.errors import InputError
from fitmill.functions.sqltext import identifier

MAX_CATALOG_ROWS = 200_000

_MIN_ROWS_PER_TASK = 5000


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent re-evaluation of expensive expressions.

    Catalyst's predicate pushdown inlines projected expressions into filters, so a line would be
    parsed again for every condition on it. A generator acts as an optimization barrier.
    """
    passthrough_cols = [identifier(name) for name in df.columns if name not in columns]
    barrier_expr = f"inline(array(struct({', '.join(map(identifier, columns))})))"
    return df.withColumns(dict(columns)).selectExpr(*passthrough_cols, barrier_expr)


def repartition_small_input(
    df: DataFrame,
    source_df: DataFrame | None = None,
    min_rows_per_task: int = _MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition input from a single small Parquet file so expensive work can use all cores.

    A row group is read by a single task. Inputs with enough files or row groups to keep the cores
    busy are returned unchanged, so large inputs are never shuffled here. A streaming DataFrame
    cannot list its input files, so pass its source table as `source_df`.
    """
    files = (df if source_df is None else source_df).inputFiles()
    if len(files) != 1 or not files[0].endswith(".parquet"):
        return df
    n_row_groups, n_rows = storage.read_parquet_counts(
        df.sparkSession, unquote(files[0])
    )
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // min_rows_per_task
    )
    return (
        df.repartition(n_partitions) if n_partitions > 2 * max(n_row_groups, 1) else df
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) via Arrow, so no Python worker starts."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, such as stored models. Raise if it exceeds `MAX_CATALOG_ROWS`."""
    rows = df.take(MAX_CATALOG_ROWS + 1)
    if len(rows) > MAX_CATALOG_ROWS:
        raise InputError(
            f"there are over {MAX_CATALOG_ROWS:,} {description}; pass fewer at a time"
        )
    return rows
