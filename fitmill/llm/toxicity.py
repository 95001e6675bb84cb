"""Toxicity scoring with a factorization machine over hashed terms.

Each text is represented as the set of 64-bit hashes of its words and their stems. The model learns
pairwise interactions as well as per-term weights, so it can flag an insult that co-occurs with a
group mention without flagging either alone. Features are binary, so long texts do not dilute them.

The second and third distinct words sharing a stem produce separate terms. This distinguishes a text
with many variants of one insult from a text with a harmless word that has the same prefix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    greatest,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from fitmill.llm.documents import with_derived_columns
from fitmill.llm.factorization import (
    FactorizationMachine,
    Training,
    fit_factorization_machine,
)
from fitmill.llm.ragged import HashIndex, RaggedArray, positions_in_runs
from fitmill.llm.tasks import map_pieces, apply_text_udf, sanitize_utf8, share
from fitmill.llm.tokens import TokenizedTexts
from fitmill.workspace import stage_and_release, task_per_file

_STEM_BYTES = (4, 6)
_FORMS_PER_STEM = 3

# These bits of a key come from the word hash and identify the form. The rest identify the stem.
_FORM_MASK = np.uint64(0xFFFF)

# About one term in a thousand reaches this G statistic by chance.
_MIN_G_STATISTIC = 10.0

_FITTED_SCHEMA = "intercept array<double>, numbers array<bigint>, weights array<double>, factors array<double>"


@dataclass(frozen=True)
class SampleLimits:
    """Size limit for the labelled sample that the model's vocabulary is built from."""

    max_examples: int = 50_000


def _extract_stem_terms(
    words: TokenizedTexts, hashes: RaggedArray, n_bytes: int
) -> RaggedArray:
    """Return a term for each of the first few distinct forms of every `n_bytes` stem in a text."""
    keys = (words.stem_hashes(n_bytes).values & ~_FORM_MASK) | (
        hashes.values & _FORM_MASK
    )
    forms = hashes.with_values(keys).where(words.lengths >= n_bytes).distinct()
    stems = forms.values & ~_FORM_MASK
    form_idx = positions_in_runs(stems, forms.owners)
    return forms.with_values(stems | form_idx.view(np.uint64)).where(
        form_idx < _FORMS_PER_STEM
    )


def extract_term_sets(texts: pa.Array) -> RaggedArray:
    """Return the distinct terms of each text."""
    words = TokenizedTexts.alphanumeric(texts)
    hashes = words.hashes()
    return hashes.distinct().followed_by(
        *(_extract_stem_terms(words, hashes, n) for n in _STEM_BYTES)
    )


def _lookup_term_ids(texts: pa.Array, vocabulary: HashIndex) -> RaggedArray:
    terms = extract_term_sets(texts)
    term_ids = vocabulary.find(terms.values)
    return terms.with_values(term_ids).where(term_ids >= 0)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: HashIndex
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.probabilities(_lookup_term_ids(texts, self.vocabulary))
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` document IDs by hash and return their ID, text and label."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    matched = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    # Prefilter so that the final single-task selection sees only about twice the sample size.
    sample_key = pmod(xxhash64("doc_id"), 2**52) / 2**52
    candidates = matched.where(sample_key < 2 * max_examples / max(matched.count(), 1))
    sampled = stage_and_release(
        candidates.orderBy(sample_key, "toxic").limit(max_examples)
    )
    texts = documents.select("doc_id", sanitize_utf8(F.col("text")).alias("text"))
    return texts.join(broadcast(sampled), "doc_id")


def _materialize_examples(examples: DataFrame) -> DataFrame:
    """Add `text_hash` and `row_no`, and materialize the sample to avoid rescanning the corpus."""
    keys = {"text_hash": xxhash64("text"), "row_no": monotonically_increasing_id()}
    return stage_and_release(examples.withColumns(keys))


def _count_terms(examples: pa.RecordBatch) -> dict:
    """Count all examples and toxic examples containing each term. The null term holds the totals."""
    term_sets = extract_term_sets(examples["text"])
    labels = examples["toxic"].to_numpy()
    terms, counts = np.unique(term_sets.values, return_counts=True)
    toxic_term_idx = np.searchsorted(
        terms, term_sets.take(np.flatnonzero(labels)).values
    )
    return {
        "term": pa.concat_arrays(
            [pa.array(terms.view(np.int64)), pa.nulls(1, pa.int64())]
        ),
        "n": np.append(counts, len(labels)),
        "n_toxic": np.append(
            np.bincount(toxic_term_idx, minlength=len(terms)), labels.sum()
        ),
    }


def _g_statistic(n_total: int, n_total_toxic: int) -> Column:
    """Compute the G-test statistic for independence between term presence and the label."""

    def x_log_x(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    def log_likelihood(n: Column, n_toxic: Column) -> Column:
        return x_log_x(n_toxic) + x_log_x(n - n_toxic) - x_log_x(n)

    n, n_toxic = F.col("n"), F.col("n_toxic")
    split_log_lik = log_likelihood(n, n_toxic) + log_likelihood(
        n_total - n, n_total_toxic - n_toxic
    )
    return 2 * (split_log_lik - log_likelihood(lit(n_total), lit(n_total_toxic)))


def _build_vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms found in at least two examples, and whether each passes the G-test."""
    counts = stage_and_release(
        map_pieces(examples, _count_terms, "term bigint, n bigint, n_toxic bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where("n > 1")
    )
    totals = counts.where("term IS NULL").select("n", "n_toxic").first() or (0, 0)
    is_significant = (_g_statistic(*totals) >= _MIN_G_STATISTIC).alias("is_telling")
    terms = (
        counts.where("term IS NOT NULL")
        .select("term", is_significant)
        .toArrow()
        .sort_by("term")
    )
    return terms["term"].to_numpy(), terms["is_telling"].to_numpy()


def _encode_examples(examples: DataFrame, vocabulary: HashIndex) -> DataFrame:
    """Return the label, text hash and term IDs of one text per document ID and label.

    Expects the output of `_materialize_examples`. Deduplication uses only keys, so term IDs are
    not shuffled for it. However often a document ID repeats, at most `SampleLimits.max_examples`
    row numbers are broadcast.
    """
    term_ids = apply_text_udf(
        lambda texts: _lookup_term_ids(texts, vocabulary).to_arrow(),
        "array<bigint>",
        F.col("text"),
    )
    first_rows = examples.groupBy("doc_id", "toxic").agg(
        min_by("row_no", "text_hash").alias("row_no")
    )
    deduped = examples.join(
        broadcast(first_rows.select("row_no")), "row_no", "left_semi"
    )
    return deduped.select(
        "toxic", "text_hash", term_ids.cast("array<int>").alias("terms")
    )


def _deduplicate_examples(
    batches: Iterable[pa.RecordBatch],
) -> tuple[RaggedArray, np.ndarray]:
    """Deduplicate `_encode_examples` rows and return term IDs and labels in deterministic order."""
    terms_by_key = {}
    for batch in batches:
        keys = zip(batch["text_hash"].to_pylist(), batch["toxic"].to_pylist())
        # These are views, so the term IDs are copied only once.
        terms_by_key.update(
            zip(keys, (terms.values.to_numpy() for terms in batch["terms"]))
        )
    sorted_keys = sorted(terms_by_key)
    term_ids = np.concatenate(
        [np.empty(0, np.int32), *(terms_by_key[key] for key in sorted_keys)]
    )
    term_sets = RaggedArray.of_sizes(
        term_ids, [len(terms_by_key[key]) for key in sorted_keys]
    )
    return term_sets, np.array([label for _, label in sorted_keys], np.int32)


def _fit_partition(
    batches: Iterable[pa.RecordBatch], is_telling: np.ndarray, training: Training
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield it as one row, pruning terms that cannot affect any score."""
    model = fit_factorization_machine(
        *_deduplicate_examples(batches), is_telling, training
    )
    active_ids = np.flatnonzero((model.weights != 0) | model.factors.any(axis=1))
    yield pa.record_batch(
        {
            "intercept": [model.intercept],
            "numbers": [active_ids],
            "weights": [model.weights[active_ids]],
            "factors": [model.factors[active_ids].ravel("F")],
        }
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    training: Training = Training(),
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Other labels and null IDs are ignored, and duplicate texts count once in the fit. Term counting
    and selection are distributed. Training is sequential, so it runs in a single task on the term
    IDs of the bounded sample. Only the vocabulary and fitted parameters are collected to the
    driver, never the examples. Without toxic examples the model flags nothing.

    Every term found in at least two examples gets latent factors, so it can contribute to
    interactions even if it is neutral alone. Only statistically significant terms get a linear
    weight.
    """
    examples = _materialize_examples(
        _sample_examples(documents, labels, limits.max_examples)
    )
    with task_per_file(examples):
        terms, is_significant = _build_vocabulary(examples)
    fit = partial(_fit_partition, is_telling=is_significant, training=training)
    sample = _encode_examples(examples, HashIndex(terms)).repartition(1)
    # Spark does not call the function on an empty sample, so fit locally in that case.
    fitted = sample.mapInArrow(fit, _FITTED_SCHEMA).toArrow() or next(fit([]))
    intercept, active_ids, weights, factors = (
        col[0].values.to_numpy() for col in fitted.columns
    )
    factors = factors.reshape((len(active_ids), training.rank), order="F")
    return ToxicityModel(
        HashIndex(terms[active_ids]), FactorizationMachine(intercept, weights, factors)
    )


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = share(documents.sparkSession, model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.scores(texts), "double", F.col("text")
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the text's toxicity probability) and `predicted` (1 if `score >= threshold`).

    The score depends only on the text, so identical texts get the same score. Null and empty texts
    are scored as having no in-vocabulary terms. No shuffle is required.
    """
    return with_derived_columns(
        documents,
        _score(documents, model),
        lambda score: {"score": score, "predicted": (score >= threshold).cast("int")},
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag, leaving the rest unchanged."""
    return documents.where(_score(documents, model) < threshold)
