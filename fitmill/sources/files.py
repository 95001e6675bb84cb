"""Load raw CSV files into the table schemas, so that every job accepts either files or tables.

Large files are read in parallel splits, and still get exact line or row numbers.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType, TimestampType

from fitmill import storage
from fitmill.errors import InputError, naming_unreadable_files
from fitmill.functions.numbers import parse_number
from fitmill.functions.sqltext import identifier
from fitmill.functions.times import parse_any_time
from fitmill.layouts import TRIP_MEASURES
from fitmill.operators.joins import LookupTable
from fitmill.operators.ranking import with_running_totals
from fitmill.operators.trips import FLAG_COLUMN
from fitmill.sources.tables import read_table, table_path
from fitmill.workspace import stage


@naming_unreadable_files()
def _read_or_raise(read_fn: Callable[[str], DataFrame], path: str) -> DataFrame:
    try:
        return read_fn(path)
    except AnalysisException as error:
        raise InputError(f"cannot read {path}: {error.getMessage()}") from error


@naming_unreadable_files()
def _with_file_row_numbers(
    df: DataFrame, columns: Sequence[Column], output_col: str, by: Sequence[str]
) -> DataFrame:
    """Select `columns` from a file scan, adding `file_name` and a 1-based row number in file order.

    Generated ids are consecutive within a split. They are materialized before use because they are
    nondeterministic and could change on recomputation.
    """
    staged = stage(
        df.select(
            *columns,
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    split_stats = staged.groupBy("file_name", "split_start").agg(
        F.max("serial").alias("last_serial"), count("*").alias("n_rows")
    )
    order_cols = [col("file_name"), col("split_start")]
    split_key = concat_ws(":", *order_cols).alias("split")
    offsets = with_running_totals(
        split_stats, by, order_cols, {"last_no": col("n_rows")}
    ).select(split_key, expr("last_no - last_serial AS shift"))
    joined = LookupTable.of(offsets, "split").attach_to(staged.select("*", split_key))
    return joined.withColumn(output_col, expr("serial + shift")).drop(
        "split", "split_start", "serial", "shift"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a table of lines: (file_name, line_no, line)."""
    raw = _read_or_raise(spark.read.text, path)
    lines = _with_file_row_numbers(
        raw, [col("value").alias("line")], "line_no", by=["file_name"]
    )
    return lines.select("file_name", "line_no", "line")


class _CsvWithHeader:
    """Reader for CSV files with a header. Columns are resolved by trimmed, lowercase name.

    Schema inference takes an extra pass. Without it, values are parsed from strings as needed.
    Columns in `string_cols` are always read as strings, even if they look numeric.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        required: Sequence[str],
        infer_types: bool,
        string_cols: Collection[str] = (),
        multi_line: bool = False,
    ) -> None:
        # A nullValue sentinel that matches no field keeps quoted empty strings from becoming null.
        reader = spark.read.option("multiLine", multi_line).options(
            header=True,
            enforceSchema=False,
            escape='"',
            timeZone="UTC",
            nullValue=uuid.uuid4().hex,
        )
        schema, self.fields = StructType(), {}
        for field in _read_or_raise(
            reader.option("inferSchema", infer_types).csv, path
        ).schema:
            name = field.name.strip().lower()
            schema.add(
                field.name, StringType() if name in string_cols else field.dataType
            )
            self.fields.setdefault(name, schema[-1])
        if missing := [
            name for name in (*string_cols, *required) if name not in self.fields
        ]:
            raise InputError(f"{path}: the header lacks {', '.join(missing)}")
        self.rows = reader.schema(schema).csv(path)

    def text(self, name: str) -> Column:
        """Return the raw column: null for an unquoted empty field, empty for a quoted one."""
        return col(identifier(self.fields[name].name))

    def number(self, name: str) -> Column:
        """Return the column as a double, parsing it if a bad value made Spark infer string."""
        field = self.fields[name]
        if isinstance(field.dataType, NumericType):
            return col(identifier(field.name)).cast("double")
        return parse_number(field.name)

    def wall_clock(self, name: str) -> Column:
        """Return the column as TIMESTAMP_NTZ. It is read as UTC so DST gaps cannot shift it."""
        field = self.fields[name]
        if isinstance(field.dataType, TimestampType):
            micros = f"unix_micros({identifier(field.name)})"
            return expr(
                f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')"
            )
        return parse_any_time(field.name)


def read_card_csv(
    spark: SparkSession, path: str, infer_types: bool = True
) -> DataFrame:
    """Read card transactions from CSV. Every column except Time and Class is a feature.

    `txn_id` is the row number across all files, ordered by file name.
    """
    csv = _CsvWithHeader(spark, path, ["time", "amount", "class"], infer_types)
    features = [name for name in csv.fields if name not in ("txn_id", "time", "class")]
    label = csv.number("class")
    columns = [
        csv.number("time").alias("time_s"),
        *(csv.number(name).alias(name) for name in features),
        when(label.isin(0, 1), label).cast("int").alias("class"),
    ]
    return _with_file_row_numbers(csv.rows, columns, "txn_id", by=[]).select(
        "txn_id", "time_s", *map(identifier, features), "class"
    )


def read_trip_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = True,
    labeled: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read the trip columns used by the duration models. A missing id becomes an empty string.

    With `multi_line`, quoted fields may contain newlines, but each file is read by a single task.
    """
    numeric_cols = [*TRIP_MEASURES, "trip_duration"] if labeled else TRIP_MEASURES
    string_cols = ["id", FLAG_COLUMN]
    csv = _CsvWithHeader(
        spark,
        path,
        ["pickup_datetime", *numeric_cols],
        infer_types,
        string_cols,
        multi_line,
    )
    return csv.rows.select(
        coalesce(csv.text("id"), lit("")).alias("id"),
        csv.text(FLAG_COLUMN).alias(FLAG_COLUMN),
        csv.wall_clock("pickup_datetime").alias("pickup_datetime"),
        *(csv.number(name).alias(name) for name in numeric_cols),
    )


_FILE_READERS = {
    "card_transactions": read_card_csv,
    "trips": read_trip_csv,
    "unlabeled_trips": partial(read_trip_csv, labeled=False),
    "card_lines": read_lines,
    "trip_lines": read_lines,
    "unlabeled_trip_lines": read_lines,
}


def load(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read `table` if `source` is a directory containing it; otherwise read `source` as CSV."""
    if storage.is_folder(spark, source) and storage.exists(
        spark, table_path(source, table)
    ):
        return read_table(spark, source, table)
    return _FILE_READERS[table](spark, source)
