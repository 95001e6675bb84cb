"""Language identification by the cross-entropy of a text under each language's character model.

Text is lowercased and each run of non-letters is collapsed to one space. A text is rejected if its
cross-entropy under the best-matching language exceeds that of nearly all texts in that language.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    percentile,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from fitmill.errors import TrainingDataError
from fitmill.llm.documents import temp_column_name, with_derived_columns
from fitmill.llm.kneser_ney import (
    CHARACTER_BITS,
    NGRAM_ORDER,
    CharacterModel,
    estimate_ngrams,
    collect_models,
    assign_shards,
)
from fitmill.llm.ragged import RaggedArray
from fitmill.llm.tasks import apply_text_udf, iter_chunk_slices, sanitize_utf8, share
from fitmill.workspace import stage_and_release

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_RESULT_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "rejected": "boolean",
}
_RESULT_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _RESULT_FIELDS.items())}>"
)

# Hold out one text in ten to calibrate the rejection thresholds on unseen data.
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 10


def _normalize_character(character: str) -> str:
    is_word_char = unicodedata.category(character).startswith(("L", "M", "Cs"))
    return character.lower()[0] if is_word_char else " "


_NORMALIZATION_TABLE = np.array(
    [ord(_normalize_character(chr(unit))) for unit in range(1 << CHARACTER_BITS)],
    np.uint16,
)


def _extract_character_ngrams(texts: pa.Array) -> RaggedArray:
    """Return each text's n-grams, one ending at each character and one at a trailing space."""
    padding = " " * (NGRAM_ORDER - 1)
    encoded = [f"{padding}{text} ".encode("utf-16-le") for text in texts.to_pylist()]
    code_units = _NORMALIZATION_TABLE[np.frombuffer(b"".join(encoded), "<u2")]
    characters = RaggedArray.of_sizes(
        code_units, [len(text_bytes) // 2 for text_bytes in encoded]
    )
    keep_mask = (code_units != _SPACE_CODE_POINT) | (
        np.roll(code_units, 1) != _SPACE_CODE_POINT
    )
    keep_mask[characters.bounds[:-1, None] + np.arange(len(padding))] = True
    return characters.where(keep_mask).grams(
        NGRAM_ORDER, np.uint64(1 << CHARACTER_BITS)
    )


def _count_ngrams(texts: pa.Array) -> dict[str, np.ndarray]:
    chunk_counts = [
        pc.value_counts(_extract_character_ngrams(texts[chunk]).values)
        for chunk in iter_chunk_slices(texts)
    ]
    counts = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
    totals = counts.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    ngrams = totals["values"].to_numpy().view(np.int64)
    return {"gram": ngrams, "n": totals["counts_sum"].to_numpy()}


def _count_ngrams_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch's n-gram counts by language and fold to send the JVM fewer rows."""
    for batch in batches:
        for lang, is_holdout in set(
            zip(batch["lang"].tolist(), batch["calibrates"].tolist())
        ):
            group = batch.filter(
                (pc.field("lang") == lang) & (pc.field("calibrates") == is_holdout)
            )
            counts = _count_ngrams(group["text"])
            keys = group.drop_columns("text").take(np.zeros_like(counts["n"]))
            yield pa.record_batch(
                {name: keys[name] for name in keys.column_names} | counts
            )


def _compute_surprisal(
    models: dict[str, CharacterModel], ngrams: RaggedArray
) -> np.ndarray:
    """Return the total n-gram surprisal in bits, indexed by language and text."""
    encoded = pa.array(ngrams.values).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    surprisals = [
        ngrams.with_values(
            np.log2(1 / model.probabilities(unique_ngrams))[indices]
        ).sums()
        for model in models.values()
    ]
    return np.array(surprisals)


def _build_predictions(
    languages: list[str],
    thresholds: dict[str, float],
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    best_indices = entropies.argmin(axis=0)
    min_entropies = entropies.min(axis=0)
    # Characters are strongly correlated, so use sqrt(n) as the effective sample size.
    odds = np.exp2((min_entropies - entropies) * np.sqrt(lengths))
    columns = (
        pa.array(languages).take(best_indices),
        1 / odds.sum(axis=0),
        min_entropies,
        min_entropies
        > np.array([thresholds.get(lang, np.inf) for lang in languages])[best_indices],
    )
    return pa.record_batch(
        dict(zip(_RESULT_FIELDS, columns, strict=True))
    ).to_struct_array()


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their cross-entropy rejection thresholds."""

    models: dict[str, CharacterModel]
    limits: dict[str, float]

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by language and text, and each text's character count."""
        ngrams = _extract_character_ngrams(texts)
        return (
            _compute_surprisal(self.models, ngrams) / np.maximum(ngrams.sizes, 1),
            ngrams.sizes,
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        return _build_predictions(
            list(self.models), self.limits, *self.cross_entropies(texts)
        )


@dataclass(frozen=True)
class ShardedLanguageIdentifier:
    """A table of models too large for one broadcast, with per-language rejection thresholds."""

    table: DataFrame
    n_shards: int
    limits: dict[str, float]

    def _shard_totals(self, shard: int) -> Column:
        n_shards = self.n_shards
        models = share(
            self.table.sparkSession, collect_models(self.table, shard, n_shards)
        )

        def compute_totals(texts: pa.Array) -> pa.Array:
            ngrams = _extract_character_ngrams(texts)
            shard_ngrams = ngrams.where(assign_shards(ngrams.values, n_shards) == shard)
            return pa.array(
                np.column_stack(
                    [
                        *_compute_surprisal(models.value, shard_ngrams),
                        shard_ngrams.sizes,
                    ]
                ).tolist()
            )

        return apply_text_udf(compute_totals, "array<double>", col("text"))

    def with_totals(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of each text's surprisal per language, then its character count.

        Rows are staged between shards, so a task never holds more than one shard.
        """
        df = documents.withColumn(output_col, self._shard_totals(0))
        for shard in range(1, self.n_shards):
            totals = zip_with(
                output_col, self._shard_totals(shard), lambda acc, x: acc + x
            )
            df = stage_and_release(df).withColumn(output_col, totals)
        return df

    def verdict(self, totals: Column) -> Column:
        languages = sorted(
            row.lang for row in self.table.select("lang").distinct().collect()
        )
        thresholds = self.limits

        def predict(batch: pa.Array) -> pa.Array:
            *surprisals, lengths = (
                batch.flatten().to_numpy().reshape(-1, len(languages) + 1).T
            )
            return _build_predictions(
                languages,
                thresholds,
                np.array(surprisals) / np.maximum(lengths, 1),
                lengths,
            )

        return arrow_udf(predict, _RESULT_TYPE)(totals)


type Identifier = LanguageIdentifier | ShardedLanguageIdentifier


def identify_languages(documents: DataFrame, identifier: Identifier) -> DataFrame:
    """Add language predictions based only on each row's full text, without shuffling `documents`.

    `lang_pred` is the language with the lowest `cross_entropy`, in bits per character, with ties
    broken by name. `score` is its likelihood normalized over the known languages, and `rejected`
    flags text that is probably in none of them. If the text is null or has no letters, or no
    languages are known, the result is "und" and rejected, with score 0 and a null cross-entropy.
    """
    result = F.struct(lit(UNDETERMINED), lit(0.0), lit(None), lit(True)).cast(
        _RESULT_TYPE
    )
    has_letter = col("text").rlike(r"\p{L}")
    totals_col = temp_column_name()
    if isinstance(identifier, ShardedLanguageIdentifier):
        documents = identifier.with_totals(documents, totals_col)
        result = when(has_letter, identifier.verdict(col(totals_col))).otherwise(result)
    elif identifier.models:
        broadcast = share(documents.sparkSession, identifier)
        prediction = apply_text_udf(
            lambda texts: broadcast.value.identify(texts), _RESULT_TYPE, col("text")
        )
        result = when(has_letter, prediction).otherwise(result)
    scored_df = with_derived_columns(
        documents,
        result,
        lambda struct: {name: struct[name] for name in _RESULT_FIELDS},
    )
    return scored_df.drop(totals_col)


def fit_language_identifier(
    examples: DataFrame,
    false_rejection_rate: float = 0.02,
    min_share: float = 0.0,
    max_grams: int | None = None,
    grams_per_shard: int = 4_000_000,
) -> Identifier:
    """Fit an identifier on the full text of all labelled `examples` (text, lang) with a letter.

    Rows are not deduplicated. Each language's threshold is calibrated to reject its own texts at
    about `false_rejection_rate`. A language with too few calibration texts rejects nothing.

    By default every n-gram is kept, and models larger than `grams_per_shard` are scored shard by
    shard. To limit model size, prune with `min_share` (see `estimate_ngrams`), and set `max_grams`
    to raise `TrainingDataError` when the n-gram count exceeds it.
    """

    def build_identifier(
        ngram_counts: DataFrame, thresholds: dict[str, float]
    ) -> Identifier:
        table = estimate_ngrams(ngram_counts, min_share)
        n_grams = table.count()
        if max_grams is not None and n_grams > max_grams:
            raise TrainingDataError(
                f"the models have over {max_grams:,} n-grams; raise min_share"
            )
        if n_grams > grams_per_shard:
            return ShardedLanguageIdentifier(
                table, math.ceil(n_grams / grams_per_shard), thresholds
            )
        return LanguageIdentifier(collect_models(table), thresholds)

    texts = examples.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        (pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0).alias("calibrates"),
        sanitize_utf8(col("text")).alias("text"),
    )
    counts = stage_and_release(
        texts.mapInArrow(
            _count_ngrams_per_batch,
            "lang string, calibrates boolean, gram bigint, n bigint",
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n) FILTER (WHERE NOT calibrates) AS n_apart"),
        )
    )
    train_counts = counts.where("n_apart > 0").withColumn("n", col("n_apart"))
    calibration_identifier = build_identifier(train_counts, {})
    # Rounding reduces cardinality, so the exact percentile needs little memory.
    entropy_if_correct = when(
        col("lang_pred") == col("lang"), F.round("cross_entropy", 3)
    )
    thresholds = (
        identify_languages(texts.where("calibrates"), calibration_identifier)
        .groupBy("lang")
        .agg(
            percentile(entropy_if_correct, 1 - false_rejection_rate),
            count(entropy_if_correct).alias("n"),
        )
        .where(col("n") >= _MIN_CALIBRATION_TEXTS)
        .drop("n")
    )
    return build_identifier(counts, dict(thresholds.collect()))
