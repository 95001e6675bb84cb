"""Document keys, and helpers for joining results back to document rows.

A documents table has an integer `doc_id` and a `text`. All operators handle edge cases alike:

- A document is keyed by both id and text. Rows with the same key count as one document, and each
  receives that document's result.
- Documents are ordered by id, nulls last. Ties are broken by text hash.
- Other columns pass through, unless overwritten by an output column of the same name.
- An empty table produces an empty result with the usual schema.
"""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    crc32,
    flatten,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from fitmill.functions.arrays import let

# Words are separated by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ("doc_order", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_order bigint, text_hash bigint"

_MAX_DOC_ID = 2**63 - 1
_TEMP_COLUMN_COUNTER = count()

type Derivation = Callable[[Column], Mapping[str, Column]]


def _key_expressions() -> list[Column]:
    return [coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)), xxhash64("text")]


def key_columns() -> list[Column]:
    """Return the non-null `DOCUMENT_KEY` columns that identify and order documents."""
    return [
        value.alias(name)
        for name, value in zip(DOCUMENT_KEY, _key_expressions(), strict=True)
    ]


def words(text: Column) -> Column:
    """Split text into words. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic 20% of ids as the evaluation holdout. Null ids are always held out."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(True))


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove items in any span of indices `first` to `last`, inclusive. Spans may overlap."""
    covered_indices = flatten(
        transform(spans, lambda span: sequence(span["first"], span["last"]))
    )

    def drop_covered(array: Column) -> Column:
        indices = transform(array, lambda _, index: index)
        return transform(
            array_except(indices, covered_indices), lambda index: array[index]
        )

    return let(items, drop_covered)


def temp_column_name() -> str:
    """Generate a unique name for a temporary column, to be dropped before returning a result."""
    return f"_fitmill_working_{next(_TEMP_COLUMN_COUNTER)}"


def with_derived_columns(df: DataFrame, value: Column, derive: Derivation) -> DataFrame:
    """Add the columns that `derive` builds from an expensive `value`, evaluated once per row."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def join_and_derive(
    df: DataFrame,
    lookup_df: DataFrame,
    join_condition: Callable[[Column], Column],
    derive: Derivation,
) -> DataFrame:
    """Left join `lookup_df` and add the columns that `derive` builds from the matching row.

    `derive` receives that row as a struct, which is null if there is no match.
    """
    temp_col = temp_column_name()
    lookup_row = col(temp_col)
    joined_df = df.join(
        lookup_df.select(struct("*").alias(temp_col)),
        join_condition(lookup_row),
        "left",
    )
    return joined_df.withColumns(dict(derive(lookup_row))).drop(temp_col)


def _key_join_condition(lookup_row: Column) -> Column:
    doc_order, text_hash = _key_expressions()
    return (lookup_row["doc_order"] == doc_order) & (
        lookup_row["text_hash"] == text_hash
    )


def join_on_document_key(
    documents_df: DataFrame, lookup_df: DataFrame, derive: Derivation
) -> DataFrame:
    """Apply `join_and_derive` on `DOCUMENT_KEY`, which must be unique in `lookup_df`.

    The lookup table grows with the corpus, so it is never broadcast.
    """
    return join_and_derive(
        documents_df, lookup_df.hint("merge"), _key_join_condition, derive
    )


def select_distinct_documents(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one arbitrary row per document whose `DOCUMENT_KEY` is in `keys_df`.

    The non-key columns of `keys_df` are included. Texts are shuffled only once, after partial
    map-side deduplication.
    """
    key_cols = [temp_column_name() for _ in DOCUMENT_KEY]
    row_number_col = temp_column_name()
    return (
        documents_df.withColumns(dict(zip(key_cols, _key_expressions(), strict=True)))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
        )
        .where(col(row_number_col) == 1)
        .join(
            keys_df.withColumnsRenamed(
                dict(zip(DOCUMENT_KEY, key_cols, strict=True))
            ).hint("merge"),
            key_cols,
        )
        .drop(row_number_col, *key_cols)
    )
