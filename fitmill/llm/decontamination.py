"""Detect training documents that contain benchmark items, using BM25 retrieval.

Items are indexed by word bigrams, which are selective enough for block-max WAND to skip nearly all
postings. Every passage of every document is a query. Each item that scores above its threshold is
then verified against the full document, with question and answer overlap measured separately.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    least,
    left,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fitmill.llm.documents import temp_column_name
from fitmill.llm.ragged import RaggedArray
from fitmill.llm.tasks import (
    fold_over_shards,
    map_pieces,
    apply_text_udf,
    sanitize_utf8,
    share,
)
from fitmill.llm.tokens import TokenizedTexts
from fitmill.llm.wand import InvertedIndex
from fitmill.operators.joins import with_group_totals
from fitmill.workspace import stage_and_release

log = logging.getLogger(__name__)

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1 = 1.2
_B = 0.75

_WORDS_PER_TERM = 2

_LEAKS_TYPE = "array<struct<item_id: bigint, bm25: double, question_overlap: double, answer_overlap: double>>"
_LEAK_FIELDS = pa.struct(
    {"item_id": pa.int64()}
    | dict.fromkeys(("bm25", "question_overlap", "answer_overlap"), pa.float64())
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Criteria for matching a benchmark item in a document. Case and punctuation are ignored.

    A passage starts every `stride` words and overlaps the next by `min_run` words. It retrieves an
    item if its score reaches `min_terms` times the item's mean term weight, or half its total.

    An item's word overlaps if it is in an n-gram of `gram_words` words also found in the document.
    The item has leaked if the overlap ratio reaches `min_overlap` for both the question and the
    whole item, or if the document contains any `min_run` consecutive words of the item.
    """

    stride: int = 48
    min_terms: float = 4.0
    gram_words: int = 4
    min_overlap: float = 0.5
    min_run: int = 13

    def __post_init__(self) -> None:
        if not _WORDS_PER_TERM <= self.gram_words <= self.min_run <= self.stride:
            raise ValueError(
                f"it must hold that 2 <= gram_words <= min_run <= stride: {self}"
            )


def split_question_answer(items_df: DataFrame) -> DataFrame:
    """Split (item_id, text) into (item_id, question, answer). The last sentence is the answer."""
    answer = regexp_extract("text", r"(?s)^.*(?:[.?!]\s|\n)\s*(\S.*)$", 1)
    question = left("text", F.length("text") - F.length(answer))
    return items_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    return RaggedArray.of_sizes(words, [len(words)]).grams(ngram_size).values


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_array, values, "right") > np.searchsorted(
        sorted_array, values
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """One shard of benchmark items, with the data a task needs to retrieve and verify them."""

    screening: DecontaminationConfig
    index: InvertedIndex
    item_ids: list[int | None]
    words: RaggedArray
    n_question_words: np.ndarray
    thresholds: np.ndarray

    def _retrieve(self, words: RaggedArray) -> dict[int, dict[int, float]]:
        """Return the best passage score, keyed by text index and then by candidate item."""
        stride = self.screening.stride
        bigrams = words.grams(_WORDS_PER_TERM)
        terms = self.index.vocabulary.find(bigrams.values)
        positions = np.flatnonzero(terms >= 0)
        text_start = bigrams.bounds[bigrams.owners[positions]]
        # A passage's id is its start offset. Its leading terms also belong to the previous passage.
        passage_start = positions - (positions - text_start) % stride
        is_shared = (positions - passage_start < self.screening.min_run) & (
            passage_start > text_start
        )
        passage_ids = np.append(passage_start, passage_start[is_shared] - stride)
        packed_keys = np.unique(
            (passage_ids << 32)
            | np.append(terms[positions], terms[positions[is_shared]])
        )
        candidates = {}
        for start, item, score in self.index.search(
            packed_keys >> 32, packed_keys & 0xFFFFFFFF
        ):
            scores = candidates.setdefault(
                np.searchsorted(bigrams.bounds, start, "right") - 1, {}
            )
            scores[item] = max(score * self.thresholds[item], scores.get(item, 0.0))
        return candidates

    def _verify(self, words: np.ndarray, scores: dict[int, float]) -> list[tuple]:
        ngram_size = self.screening.gram_words
        min_run = self.screening.min_run
        min_overlap = self.screening.min_overlap
        ngrams = np.sort(_hash_ngrams(words, ngram_size))
        runs = np.sort(_hash_ngrams(words, min_run))
        leaks = []
        for item, score in scores.items():
            ngram_matches = _isin_sorted(
                _hash_ngrams(self.words[item], ngram_size), ngrams
            )
            overlap_mask = np.convolve(ngram_matches, np.ones(ngram_size)) > 0
            question_overlap, answer_overlap = (
                part.mean() if len(part) else None
                for part in np.split(overlap_mask, [self.n_question_words[item]])
            )
            meets_min_overlap = overlap_mask.mean() >= min_overlap and (
                question_overlap is None or question_overlap >= min_overlap
            )
            if (
                meets_min_overlap
                or _isin_sorted(_hash_ngrams(self.words[item], min_run), runs).any()
            ):
                leaks.append(
                    (self.item_ids[item], score, question_overlap, answer_overlap)
                )
        return leaks

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.alphanumeric(texts).hashes()
        leaks = {
            i: self._verify(words[i], scores)
            for i, scores in self._retrieve(words).items()
        }
        return pa.array(
            [leaks.get(i, []) for i in range(len(texts))], pa.list_(_LEAK_FIELDS)
        )


def _hash_item_batch(batch: pa.RecordBatch) -> dict:
    words = TokenizedTexts.alphanumeric(batch["text"]).hashes()
    return {
        "item": batch["item"],
        "item_id": batch["item_id"],
        "n_question_words": TokenizedTexts.alphanumeric(batch["question"]).starts.sizes,
        "words": words.to_arrow(),
        "terms": words.grams(_WORDS_PER_TERM).to_arrow(),
    }


def _prepare_items(items_df: DataFrame, config: DecontaminationConfig) -> DataFrame:
    question = sanitize_utf8(col("question"))
    answer = sanitize_utf8(col("answer"))
    texts_df = items_df.select(
        xxhash64("item_id", question, answer).alias("item"),
        col("item_id").cast("bigint"),
        question.alias("question"),
        concat_ws(" ", question, answer).alias("text"),
    )
    schema = (
        "item bigint, item_id bigint, n_question_words bigint, words array<bigint>, "
        "terms array<bigint>"
    )
    hashed_df = stage_and_release(
        map_pieces(texts_df.distinct(), _hash_item_batch, schema)
    )
    is_short = size("words") < config.gram_words
    if n_short := hashed_df.where(is_short).count():
        log.warning(
            "%d items have under %d words and match nothing", n_short, config.gram_words
        )
    return hashed_df.where(~is_short)


def _build_postings(
    items_df: DataFrame, n_items: int, n_terms: int, config: DecontaminationConfig
) -> DataFrame:
    """Return each item's terms with their BM25 `weight` and the item's retrieval `threshold`."""
    occurrences_df = items_df.selectExpr(
        "item", "size(terms) AS length", "explode(terms) AS term"
    )
    term_counts_df = occurrences_df.groupBy("item", "length", "term").agg(
        count("*").alias("frequency")
    )
    term_freq = col("frequency")
    length = col("length")
    doc_freq = col("n_holders")
    idf = F.log(1 + (n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _K1 * (1 - _B + _B * length * n_items / max(n_terms, 1))
    item_window = Window.partitionBy("item")
    avg_weight = avg("weight").over(item_window)
    total_weight = F.sum("weight").over(item_window)
    threshold = least(config.min_terms * avg_weight, total_weight / 2)
    return (
        with_group_totals(term_counts_df, ["term"], ["item"], n_holders=count("*"))
        .withColumn("weight", idf * term_freq * (_K1 + 1) / (term_freq + length_norm))
        .select("item", "term", "weight", threshold.alias("threshold"))
    )


def _collect_benchmark_index(
    indexed_df: DataFrame, config: DecontaminationConfig
) -> _BenchmarkIndex:
    items = indexed_df.toArrow().sort_by("item")
    words, terms, weights = map(
        RaggedArray.from_arrow, items.select(["words", "terms", "weights"])
    )
    thresholds = items["threshold"].to_numpy()
    return _BenchmarkIndex(
        config,
        InvertedIndex(
            terms.values, terms.owners, weights.values / thresholds[terms.owners]
        ),
        items["item_id"].to_pylist(),
        words.with_values(words.values.view(np.uint64)),
        items["n_question_words"].to_numpy(),
        thresholds,
    )


def find_leaks(
    documents_df: DataFrame,
    items_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    terms_per_index: int = 1_000_000,
    name: str = "leaks",
) -> DataFrame:
    """Add an array column of the benchmark items (item_id, question, answer) found in each text.

    Each entry has the item_id, the best passage `bm25` score, and the `question_overlap` and
    `answer_overlap` ratios, which are null for a part without words. Rows are checked
    independently, and null or empty texts get an empty array. A null question or answer is treated
    as empty, and items are deduplicated. Items with fewer than `gram_words` words never match;
    their count is logged. In scripts without spaces, each character counts as a word.

    Documents are not shuffled. If the items exceed `terms_per_index` terms in total, they are
    hash-partitioned into several indexes that use global BM25 statistics.
    """
    hashed_df = _prepare_items(items_df, config)
    n_items, n_terms = hashed_df.selectExpr(
        "count(*)", "coalesce(sum(size(terms)), 0)"
    ).first()
    item_terms_df = (
        _build_postings(hashed_df, n_items, n_terms, config)
        .groupBy("item", "threshold")
        .agg(collect_list(struct("term", "weight")).alias("postings"))
        .selectExpr(
            "item", "threshold", "postings.term AS terms", "postings.weight AS weights"
        )
    )
    indexed_df = stage_and_release(hashed_df.drop("terms").join(item_terms_df, "item"))

    def add_leaks(df: DataFrame, shard_df: DataFrame) -> DataFrame:
        shared_index = share(
            df.sparkSession, _collect_benchmark_index(shard_df, config)
        )
        shard_leaks = apply_text_udf(
            lambda texts: shared_index.value.leaks(texts), _LEAKS_TYPE, col("text")
        )
        return df.withColumn(name, sort_array(concat(name, shard_leaks)))

    initial_df = documents_df.withColumn(name, array().cast(_LEAKS_TYPE))
    return fold_over_shards(
        initial_df, indexed_df, col("item"), n_terms / terms_per_index, add_leaks
    )


def is_contaminated(leaks_col: str = "leaks") -> Column:
    return size(leaks_col) > 0


def drop_contaminated(
    documents_df: DataFrame,
    items_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a benchmark item, leaving the rest unchanged."""
    leaks_col = temp_column_name()
    with_leaks_df = find_leaks(documents_df, items_df, config, name=leaks_col)
    return with_leaks_df.where(~is_contaminated(leaks_col)).drop(leaks_col)
