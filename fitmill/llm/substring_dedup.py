"""Deduplicate repeated passages across a corpus using sharded Aho-Corasick automata.

Matching every document against every shard would be quadratic in corpus size. Instead, word windows
are partitioned by their anchor (minimizer), the n-gram in the window with the smallest hash.
Identical windows have the same anchor. Adjacent windows usually share one and form a segment.

1. Split all documents into segments and count the anchors.
2. Shard the segments by anchor, skipping anchors that occur only once and so cannot match.
3. In each shard, verify which phrases repeat, compile them into an automaton, and scan the text.

Frequent anchors are salted across multiple shards to limit skew. Each of those shards receives the
list of its phrases that first occur in another shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    crc32,
    explode,
    expr,
    inline,
    lag,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fitmill.functions.arrays import let
from fitmill.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    key_columns,
    select_distinct_documents,
    join_on_document_key,
    remove_spans,
    word_count,
)
from fitmill.llm.phrase_automata import find_repeated_phrases
from fitmill.llm.ragged import RaggedArray, mark_run_starts
from fitmill.llm.tasks import map_pieces
from fitmill.llm.tokens import TokenizedTexts
from fitmill.operators.joins import join_many_to_one
from fitmill.workspace import stage_and_release

_POSITION_KEY = (*DOCUMENT_KEY, "start")


def _mark_run_ends(starts: np.ndarray) -> np.ndarray:
    return np.roll(starts, -1)


def _sort_and_hash_segments(shard: pa.Table) -> tuple[pa.Table, RaggedArray]:
    """Return a shard's segments sorted by corpus position, along with their word hashes."""
    segments = shard.sort_by([(name, "ascending") for name in _POSITION_KEY])
    return (
        segments,
        TokenizedTexts.between_spaces(segments["text"].combine_chunks()).hashes(),
    )


def _locate_words(
    segments: pa.Table, words: RaggedArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map shard-level word indices to their segment index and word position in the document."""
    segment_idx = words.owners[indices]
    return (
        segment_idx,
        segments["start"].to_numpy()[segment_idx] + indices - words.bounds[segment_idx],
    )


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage deduplication settings.

    `window_words` is the minimum duplicate length. The other settings only affect performance.
    """

    window_words: int = 20
    anchor_words: int = 8
    stretches_per_shard: int = 2000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.anchor_words <= self.window_words
            or self.stretches_per_shard < 1
        ):
            raise ValueError(
                f"settings must be positive, and an anchor fit in a window: {self}"
            )

    def cut(self, documents: pa.RecordBatch) -> dict:
        """Split documents into segments, each with its anchor, first word index and byte range."""
        words = TokenizedTexts.between_spaces(documents["text"])
        hashes = words.hashes()
        ngrams_per_window = self.window_words - self.anchor_words + 1
        ngrams = hashes.grams(self.anchor_words)
        anchors = ngrams.window_minima(ngrams_per_window).values
        windows = hashes.window_starts(self.window_words)
        is_first = mark_run_starts(anchors, windows.owners)
        doc_idx = windows.owners[is_first]
        first = windows.values[is_first]
        last = windows.values[_mark_run_ends(is_first)] + self.window_words - 1
        begin = words.starts.values[first]
        end = words.starts.values[last] + words.lengths[last]
        last_ngrams = ngrams.values[
            ngrams.window_starts(ngrams_per_window).values + ngrams_per_window - 1
        ]
        anchor_repeats = (last_ngrams == anchors) & ~is_first
        return {name: documents[name].take(doc_idx) for name in DOCUMENT_KEY} | {
            "anchor": anchors[is_first].view(np.int64),
            "repeats_itself": np.logical_or.reduceat(
                anchor_repeats, np.flatnonzero(is_first)
            ),
            "start": (first - hashes.bounds[doc_idx]).astype(np.int32),
            "offset": (begin - words.text_bytes.bounds[doc_idx]).astype(np.int32),
            "n_bytes": (end - begin).astype(np.int32),
        }

    def phrases(self, shard: pa.Table) -> pa.Table:
        """Return the hash and first position of each distinct window in a shard."""
        segments, hashes = _sort_and_hash_segments(shard)
        phrases, first = np.unique(
            hashes.grams(self.window_words).values, return_index=True
        )
        positions = hashes.window_starts(self.window_words).values[first]
        segment_idx, start = _locate_words(segments, hashes, positions)
        keys = {
            name: segments[name].take(segment_idx) for name in (*DOCUMENT_KEY, "shard")
        }
        return pa.table(keys | {"start": start, "phrase": phrases.view(np.int64)})

    def repeats(self, shard: pa.Table, seen_phrases: pa.Table) -> pa.Table:
        """Return the first and last word index of each run of previously seen windows in a shard."""
        segments, hashes = _sort_and_hash_segments(shard)
        seen_hashes = seen_phrases["phrase"].to_numpy().view(np.uint64)
        positions = find_repeated_phrases(hashes, self.window_words, seen_hashes)
        segment_idx, start = _locate_words(segments, hashes, positions)
        is_first = mark_run_starts(positions - np.arange(len(positions)), segment_idx)
        last = start[_mark_run_ends(is_first)] + self.window_words - 1
        span = {"first": start[is_first], "last": last}
        return pa.table(
            {name: segments[name].take(segment_idx[is_first]) for name in DOCUMENT_KEY}
            | span
        )


def _first_occurrence_keys(documents: DataFrame) -> DataFrame:
    """Return the `DOCUMENT_KEY` of the first document with each distinct text."""
    keyed = documents.select(*key_columns(), crc32("text").alias("check"))
    originals = keyed.groupBy("text_hash", "check").agg(
        F.min("doc_order").alias("doc_order")
    )
    return originals.select(*DOCUMENT_KEY)


def _find_candidate_segments(
    documents: DataFrame, originals: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Collect each original document's segments that have a recurring anchor, with its count `n`.

    Anchors that recur only in exact copies of a document are excluded.
    """
    texts = documents.where("text IS NOT NULL").select(
        *key_columns(), col("text").cast("binary")
    )
    fields = "anchor bigint, repeats_itself boolean, start int, offset int, n_bytes int"
    segments = stage_and_release(
        map_pieces(texts, config.cut, f"{DOCUMENT_KEY_SCHEMA}, {fields}")
    )
    position_hash = col("text_hash").bitwiseXOR(col("start"))
    is_recurring = (F.min(position_hash) != F.max(position_hash)) | bool_or(
        "repeats_itself"
    )
    recurring_anchors = stage_and_release(
        segments.groupBy("anchor")
        .agg(count("*").alias("n"), is_recurring.alias("recurs"))
        .where("recurs")
        .drop("recurs")
    )
    return (
        join_many_to_one(segments, recurring_anchors.hint("merge"), "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("collect_set(struct(anchor, n, start, offset, n_bytes)) AS stretches")
        )
        .join(originals, list(DOCUMENT_KEY))
    )


def _shard_segments(
    documents: DataFrame, candidates: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return each candidate segment's text and shard, and whether its anchor is salted."""
    n_segments = candidates.selectExpr("coalesce(sum(size(stretches)), 1)").first()[0]
    n_shards = math.ceil(n_segments / config.stretches_per_shard)

    def assign_shard(text: Column, segment: Column) -> Column:
        n_salts = ceil(segment["n"] / config.stretches_per_shard)
        salt = pmod(xxhash64(*DOCUMENT_KEY, segment["start"]), n_salts)
        return struct(
            pmod(xxhash64(segment["anchor"], salt), n_shards).alias("shard"),
            (n_salts > 1).alias("is_dealt"),
            segment["start"].alias("start"),
            substring(text, segment["offset"] + 1, segment["n_bytes"]).alias("text"),
        )

    sharded_segments = let(
        col("text").cast("binary"),
        lambda text: transform(
            "stretches", lambda segment: assign_shard(text, segment)
        ),
    )
    candidate_docs = select_distinct_documents(
        documents.select("doc_id", "text"), candidates
    )
    return candidate_docs.select(*key_columns(), "text", "stretches").select(
        *DOCUMENT_KEY, inline(sharded_segments)
    )


def _find_cross_shard_phrases(
    segments: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    schema = f"{DOCUMENT_KEY_SCHEMA}, shard bigint, start bigint, phrase bigint"
    later_shards = array_remove(
        collect_set("shard"), min_by("shard", struct(*_POSITION_KEY))
    )
    shards = segments.where("is_dealt").groupBy("shard")
    phrases = shards.applyInArrow(lambda shard: config.phrases(shard), schema)
    return phrases.groupBy("phrase").agg(explode(later_shards).alias("shard"))


def _merge_spans(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent word ranges into a sorted `spans` array per document."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first")
    starts_span = coalesce(col("first") > lag("last").over(window) + 1, lit(True))
    return (
        runs.withColumn("starts_span", starts_span)
        .withColumn("span_no", count_if("starts_span").over(window))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(expr("struct(int(min(first)) AS first, int(max(last)) AS last) AS span"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def remove_repeated_passages(
    documents: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs earlier in the input.

    The earlier occurrence may be in a previous document or in the same one. Words are compared
    exactly, ignoring the whitespace between them, and retained words keep their trailing
    whitespace. `removed_spans` lists the `first` and `last` word index of each removed span. No
    rows are dropped; texts that are null, empty or shorter than a window are unchanged.
    """
    originals = stage_and_release(_first_occurrence_keys(documents))
    candidates = stage_and_release(
        _find_candidate_segments(documents, originals, config)
    )
    segments = stage_and_release(_shard_segments(documents, candidates, config))
    seen_phrases = stage_and_release(_find_cross_shard_phrases(segments, config))
    runs = (
        segments.groupBy("shard")
        .cogroup(seen_phrases.groupBy("shard"))
        .applyInArrow(
            lambda shard, seen: config.repeats(shard, seen),
            f"{DOCUMENT_KEY_SCHEMA}, first bigint, last bigint",
        )
    )
    document_spans = stage_and_release(
        originals.join(_merge_spans(runs), list(DOCUMENT_KEY), "left")
    )

    def build_full_span(n_words: Column) -> Column:
        span = struct(lit(0).alias("first"), (n_words - 1).cast("int").alias("last"))
        return when(n_words >= config.window_words, array(span))

    def build_removed_spans(original: Column) -> dict[str, Column]:
        duplicate_doc_spans = when(
            original.isNull(), let(word_count(col("text")), build_full_span)
        )
        return {
            "removed_spans": coalesce(duplicate_doc_spans, original["spans"], array())
        }

    spans = col("removed_spans")
    spaced_words = regexp_extract_all(
        "text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    deduped_text = when(
        size(spans) > 0, array_join(remove_spans(spaced_words, spans), "")
    )
    return join_on_document_key(
        documents, document_spans, build_removed_spans
    ).withColumn("text", coalesce(deduped_text, "text"))
