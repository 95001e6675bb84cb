"""Helpers for running NumPy code on bounded-size chunks in Spark tasks."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from fitmill.llm.ragged import mark_run_starts
from fitmill.workspace import stage_and_release

# Sized so that intermediate arrays fit in the CPU cache. A single longer text is never split.
_CHUNK_BYTES = 1 << 20


def iter_chunk_slices(*text_columns: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices whose text size, excluding the last row, is bounded."""
    sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in text_columns
    )
    starts = np.flatnonzero(mark_run_starts((np.cumsum(sizes) - sizes) // _CHUNK_BYTES))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `function` as an Arrow UDF. It receives valid UTF-8, with nulls as empty strings."""

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_to_chunks, result_type)(sanitize_utf8(text))


def sanitize_utf8(text: Column) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 so that tasks can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_pieces(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], dict[str, Any]],
    schema: str,
    texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply `function`, which returns a dict of output columns, to each chunk of `df`."""

    def apply_to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(*(batch[name] for name in texts)):
                yield pa.record_batch(function(batch[chunk]))

    return df.mapInArrow(apply_to_chunks, schema)


def rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `n_rows` rows. The last may be smaller."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, count = [], 0
    if count:
        yield pa.Table.from_batches(buffer)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where its classes cannot be imported."""

    def __init__(self, value: Any) -> None:
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def fold_over_shards(
    df: DataFrame,
    table: DataFrame,
    shard_by: Column,
    n_shards: float,
    step: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Update `df` with `step(df, shard)` for each shard of a table that tasks load into memory.

    Results are materialized between steps, so a task never holds more than one shard.
    """
    shard_count = max(math.ceil(n_shards), 1)
    for shard_id in range(shard_count):
        shard = table.where(pmod(xxhash64(shard_by), shard_count) == shard_id)
        df = step(stage_and_release(df) if shard_id else df, shard)
    return df
