"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated in Spark.

A character is a UTF-16 code unit, so an n-gram of up to four characters packs into one long, with
the last character in the lowest bits.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftrightunsigned

from fitmill.llm.ragged import HashIndex
from fitmill.operators.frames import union_all
from fitmill.workspace import stage_and_release

NGRAM_ORDER = 4
CHARACTER_BITS = 16

_DISCOUNT = 0.75


@dataclass(frozen=True)
class _NgramLevel:
    """Discounted probabilities and backoff weights for the n-grams of one order.

    The last element of each value array is the default for an unseen n-gram or context.
    """

    grams: HashIndex
    discounted: np.ndarray
    contexts: HashIndex
    leftover: np.ndarray

    @classmethod
    def of(cls, estimates: pa.Table) -> Self:
        ngrams = estimates["gram"].to_numpy().view(np.uint64)
        discounted = estimates["discounted"].to_numpy()
        contexts, context_indices = np.unique(
            ngrams >> CHARACTER_BITS, return_inverse=True
        )
        backoff = 1 - np.bincount(context_indices, discounted)
        return cls(
            HashIndex(ngrams),
            np.append(discounted, 0),
            HashIndex(contexts),
            np.append(backoff, 1),
        )


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model that interpolates discounted estimates with lower-order ones."""

    levels: tuple[_NgramLevel, ...]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        probs = np.full(len(ngrams), 0.5**CHARACTER_BITS)
        for order, level in enumerate(self.levels, start=1):
            suffixes = ngrams & ((1 << CHARACTER_BITS * order) - 1)
            probs *= level.leftover[level.contexts.find(suffixes >> CHARACTER_BITS)]
            probs += level.discounted[level.grams.find(suffixes)]
        return probs


def _estimate_all_orders(counts: DataFrame) -> DataFrame:
    """Estimate discounted probabilities at every order. Lower orders use continuation counts."""
    levels = [
        counts.selectExpr("lang", "gram", "n", "n AS uses", f"{NGRAM_ORDER} AS length")
    ]
    for order in reversed(range(1, NGRAM_ORDER)):
        suffix = pmod("gram", 1 << CHARACTER_BITS * order).alias("gram")
        by_suffix = levels[-1].groupBy("lang", suffix)
        continuation_counts = by_suffix.agg(
            count("*").alias("n"), F.sum("uses").alias("uses")
        )
        levels.append(continuation_counts.withColumn("length", lit(order)))
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy(
        "lang", "length", shiftrightunsigned("gram", CHARACTER_BITS)
    )
    discounted = (col("n") - _DISCOUNT) / F.sum("n").over(context_window)
    return union_all(levels).withColumn("discounted", discounted)


def estimate_ngrams(counts: DataFrame, min_share: float) -> DataFrame:
    """Build the model table from the highest-order n-gram `counts` (lang, gram, n).

    Estimates use all counts. If `min_share` is positive, n-grams with a lower relative frequency in
    their language are then pruned, and their probability mass goes to lower orders.
    """
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n_characters"))
    return stage_and_release(
        stage_and_release(_estimate_all_orders(counts))
        .join(stage_and_release(totals), "lang")
        .where(col("uses") >= min_share * col("n_characters"))
        .select("lang", "length", "gram", "discounted")
    )


def assign_shards(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each n-gram a shard by its second-to-last character, which ends all its contexts."""
    return (ngrams >> CHARACTER_BITS) % (1 << CHARACTER_BITS) % n_shards


def collect_models(
    model_table: DataFrame, shard: int = 0, n_shards: int = 1
) -> dict[str, CharacterModel]:
    """Collect one model per language to the driver. Each is exact for the n-grams in `shard`."""
    previous_char = shiftrightunsigned("gram", CHARACTER_BITS) % (1 << CHARACTER_BITS)
    shard_df = model_table.where(
        (col("length") == 1) | (previous_char % n_shards == shard)
    )
    estimates = shard_df.toArrow().sort_by("gram")

    def build_model(lang_table: pa.Table) -> CharacterModel:
        by_order = (
            lang_table.filter(pc.field("length") == order)
            for order in range(1, NGRAM_ORDER + 1)
        )
        return CharacterModel(tuple(map(_NgramLevel.of, by_order)))

    languages = sorted(estimates["lang"].unique().to_pylist())
    return {
        lang: build_model(estimates.filter(pc.field("lang") == lang))
        for lang in languages
    }
