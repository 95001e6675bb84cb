"""Frequency-based indexing of string columns.

`StringIndexer` does the same, but must hold every distinct value in memory, and dirty text can
have unbounded cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, when

from fitmill.operators.frames import create_small_dataframe
from fitmill.operators.joins import LookupTable
from fitmill.operators.ranking import with_row_index

# Maximum number of distinct values to index without a distributed sort.
FEW_CATEGORIES = 1000


def build_category_index(df: DataFrame, column: str, name: str) -> DataFrame:
    """Return one row per distinct value, with its count `n_rows` and its index in column `name`.

    Indices start at 0 in descending count order, with ties broken by code point order. Null values
    get a null index.
    """
    counts_df = df.groupBy(column).agg(count("*").alias("n_rows"))
    sort_order = [isnull(column), desc("n_rows"), col(column)]
    most_frequent = counts_df.orderBy(sort_order).take(FEW_CATEGORIES + 1)
    if len(most_frequent) <= FEW_CATEGORIES:
        indexed_rows = [(*row, position) for position, row in enumerate(most_frequent)]
        indexed_df = create_small_dataframe(
            df.sparkSession, indexed_rows, f"{counts_df.schema.toDDL()}, {name} int"
        )
    else:
        indexed_df = with_row_index(counts_df, sort_order, name)
    return indexed_df.withColumn(name, when(isnotnull(column), col(name).cast("int")))


def with_category_index(
    df: DataFrame, index: DataFrame, column: str, name: str
) -> DataFrame:
    """Add each row's index from a `build_category_index` result, dropping unmatched rows."""
    lookup_df = index.select(column, col(name).cast("double"))
    return LookupTable.of_stored(lookup_df, column).attach_to(df)
