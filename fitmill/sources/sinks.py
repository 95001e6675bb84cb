"""Writers for tables, CSV exports and `Name: value` reports.

Tables and published predictions are never overwritten. A CSV export or report overwrites its own
previous output, but never a directory written by anything else.

By default an export has one file per directory, as downstream consumers expect. Rows are computed
and formatted in parallel, but a single task has to write each file. For large data, use
`single_file=False`: every task writes its own part file with a header, which avoids the shuffle.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lit,
    nvl,
    url_decode,
    url_encode,
)

from fitmill import storage
from fitmill.errors import OutputError, naming_unreadable_files
from fitmill.functions.csv import quote_if_needed, split_fields
from fitmill.operators.frames import (
    with_columns_once,
    shuffle_partitions,
    create_small_dataframe,
)
from fitmill.workspace import parquet_writer, run_concurrently

PREDICTION_HEADER = "id,y_pred"

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise `OutputError` if `path` already exists."""
    if storage.exists(spark, path):
        raise OutputError(f"{path} exists already and will not be replaced")


@contextmanager
def _guard_write(
    spark: SparkSession, path: str, replaceable: bool = False
) -> Iterator[str]:
    """Yield the save mode for `path` and re-raise write failures as `OutputError`.

    The first write of a replaceable output creates a sibling marker file that allows later
    overwrites. That first write may target an existing directory, provided it is empty.
    """
    parent, sep, name = path.rpartition("/")
    marker_path = f"{parent}{sep}_{name}.replaceable"
    try:
        if replaceable and storage.exists(spark, marker_path):
            mode = "overwrite"
        elif replaceable and storage.is_empty_folder(spark, path):
            mode = "append"
        else:
            require_path_absent(spark, path)
            mode = "errorifexists"
        if replaceable:
            storage.touch(spark, marker_path)
        with naming_unreadable_files():
            yield mode
    except Py4JJavaError as error:
        raise OutputError(
            f"cannot write {path}: {error.java_exception.getMessage()}"
        ) from error


def _encode_partition_values(df: DataFrame, per: Sequence[str]) -> DataFrame:
    """URL-encode partition values, which come from the data, to be safe on any file system."""
    return df.withColumns({name: url_encode(name) for name in per}) if per else df


def _decode_partition_values(df: DataFrame, per: Sequence[str]) -> DataFrame:
    decoded = {name: url_decode(nvl(name, lit(""))) for name in per}
    return df.withColumns(decoded) if per else df


def _repartition_for_write(df: DataFrame, per: Sequence[str]) -> DataFrame:
    """Repartition so each directory is written by one task, with directories in parallel."""
    return df.repartition(shuffle_partitions(df), *per) if per else df.repartition(1)


def write_table(df: DataFrame, path: str, per: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table partitioned by `per`, and return the written rows."""
    with _guard_write(df.sparkSession, path) as mode:
        parquet_writer(_encode_partition_values(df, per)).partitionBy(*per).save(
            path, mode=mode
        )
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return _decode_partition_values(written, per).select(df.columns) if per else written


def write_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Write new tables concurrently to `<output_dir>/<name>`, and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return run_concurrently(spark, *writes)


def write_train_test_split(split: DataFrame, output_dir: str) -> None:
    """Write `split/side=train` and `split/side=test` in one pass, based on `held_out`."""
    output = split.withColumn("side", expr("if(held_out, 'test', 'train')")).drop(
        "held_out"
    )
    write_table(output, f"{output_dir}/split", per=["side"])


def write_csv(
    df: DataFrame, path: str, per: Sequence[str] = (), single_file: bool = True
) -> DataFrame:
    """Overwrite a CSV export partitioned by `per`, and return the written rows.

    Numbers are written at full precision.
    """
    spark = df.sparkSession
    stringified = df.selectExpr(*(f"string({name}) AS {name}" for name in df.columns))
    output = _encode_partition_values(stringified, per)
    if single_file:
        output = _repartition_for_write(output, per)
    with _guard_write(spark, path, replaceable=True) as mode:
        output.write.partitionBy(*per).options(**_CSV_OPTIONS).csv(path, mode=mode)

    # multiLine makes files unsplittable, so enable it only if a string column could hold newlines.
    has_string_cols = any(
        dtype == "string" and name not in per for name, dtype in df.dtypes
    )
    reader = spark.read.schema(df.schema).options(
        **_CSV_OPTIONS, multiLine=has_string_cols
    )
    # Empty strings are read as null by default; a sentinel that matches no value prevents that.
    written = reader.csv(path, nullValue=uuid.uuid4().hex)
    return _decode_partition_values(written, per).select(df.columns)


def _prepend_headers(predictions: DataFrame, partitions: DataFrame) -> DataFrame:
    """Format predictions as CSV lines, colocated by output partition with the header first."""
    partition_cols = partitions.columns
    headers = partitions.withColumns(
        {"is_header": lit(True), "value": lit(PREDICTION_HEADER)}
    )
    line = concat_ws(",", quote_if_needed(col("id")), "y_pred")
    data_lines = predictions.select(
        *partition_cols, lit(False).alias("is_header"), line.alias("value")
    )
    lines = _repartition_for_write(
        _encode_partition_values(headers.unionByName(data_lines), partition_cols),
        partition_cols,
    )
    return lines.sortWithinPartitions(*partition_cols, desc("is_header")).drop(
        "is_header"
    )


def publish_predictions(
    predictions: DataFrame,
    path: str,
    partitions: DataFrame | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Write predictions to new files with an `id,y_pred` header, and return the written rows.

    Each row of `partitions` defines an output partition. With `single_file`, a partition with no
    predictions still gets a header-only file.
    """
    spark = predictions.sparkSession
    partitions = spark.range(1).select() if partitions is None else partitions
    partition_cols = partitions.columns
    output = predictions.select(*partition_cols, "id", "y_pred")
    if partition_cols and partitions.isEmpty():
        return output.limit(0)
    if single_file:
        writer = _prepend_headers(output, partitions).write.format("text")
    else:
        writer = (
            _encode_partition_values(output, partition_cols)
            .write.format("csv")
            .options(**_CSV_OPTIONS)
        )
    with _guard_write(spark, path) as mode:
        writer.partitionBy(*partition_cols).save(path, mode=mode)

    schema = ", ".join(f"{name} string" for name in ["value", *partition_cols])
    written = _decode_partition_values(
        spark.read.schema(schema).text(path, lineSep="\n"), partition_cols
    )
    data_lines = written.where(col("value") != PREDICTION_HEADER)
    parsed = with_columns_once(data_lines, {"fields": split_fields("value")})
    return parsed.selectExpr(
        *partition_cols, "fields[0] AS id", "double(fields[1]) AS y_pred"
    )


def format_report(values: Mapping[str, object]) -> str:
    """Format `values` as `Name: value` lines in order. Lists are rendered as `[1.0,2.0]`."""

    def format_value(value: object) -> str:
        if isinstance(value, list | tuple):
            return f"[{','.join(map(str, value))}]"
        return "null" if value is None else str(value)

    return "\n".join(f"{name}: {format_value(value)}" for name, value in values.items())


def write_report(spark: SparkSession, path: str, values: Mapping[str, object]) -> None:
    """Overwrite a directory with one text file of `Name: value` lines."""
    report = create_small_dataframe(spark, [(format_report(values),)], "value string")
    with _guard_write(spark, path, replaceable=True) as mode:
        report.write.mode(mode).text(path)


def write_reports(
    spark: SparkSession,
    path: str,
    per: str,
    reports: Mapping[str, Mapping[str, object]],
) -> None:
    """Like `write_report`, with a `<per>=<name>` partition for each named report."""
    rows = [(name, format_report(values)) for name, values in reports.items()]
    output = _encode_partition_values(
        create_small_dataframe(spark, rows, f"{per} string, value string"), [per]
    )
    with _guard_write(spark, path, replaceable=True) as mode:
        output.write.mode(mode).partitionBy(per).text(path)
