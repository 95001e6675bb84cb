"""Exact Jaccard similarity on word shingle sets: candidate filtering and pair verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from fitmill.llm.ragged import RaggedArray, mix64, concat_ranges
from fitmill.llm.tasks import map_pieces
from fitmill.llm.tokens import TokenizedTexts
from fitmill.operators.joins import LookupTable, join_many_to_one, with_group_totals
from fitmill.workspace import stage_and_release, stage_result_and_cleanup

_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and the minimum Jaccard similarity, in percent, for two texts to match."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"shingle_words must be positive, and percent from 1 to 100: {self}"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each ASCII-lowercased text's shingle hashes, padding short texts to one shingle."""
        words = TokenizedTexts.between_spaces(pc.ascii_lower(texts)).hashes()
        sizes = np.where(
            words.sizes > 0, np.maximum(words.sizes, self.shingle_words), 0
        )
        padded = RaggedArray.of_sizes(np.zeros(sizes.sum(), np.uint64), sizes)
        padded.values[concat_ranges(padded.bounds[:-1], words.sizes)] = words.values
        shingles = padded.grams(self.shingle_words)
        return shingles.with_values(mix64(shingles.values)).distinct()

    def is_reached[T: (Column, np.ndarray)](
        self, n_shared: T, size: T, other_size: T
    ) -> T:
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)


def join_pair_texts(
    pairs: DataFrame, texts: DataFrame, pairs_per_copy: int = 1000
) -> DataFrame:
    """Join the staged `pairs` (a, b) to `texts` (node, text), adding `a_text` and `b_text`.

    The centre of a large group is paired with every member, which skews the join. These hot keys
    are salted: the text is replicated once per `pairs_per_copy` pairs, and the pairs are hashed
    across the replicas. AQE skew handling would act too late, because it measures the pairs before
    the texts are joined to them.
    """
    endpoints = pairs.select(explode(array("a", "b")).alias("node"))
    copy_counts = endpoints.groupBy("node").agg(
        ceil(count("*") / pairs_per_copy).alias("n_copies")
    )
    hot_keys = LookupTable.of(copy_counts.where("n_copies > 1"), "node")
    n_copies = coalesce("n_copies", lit(1))
    salts = explode(sequence(lit(0), n_copies - 1))
    salted_texts = hot_keys.attach_to(texts, "left").select("node", salts, "text")
    for side in ("a", "b"):
        pairs = (
            hot_keys.attach_to(pairs.withColumn("node", col(side)), "left")
            .withColumn(f"{side}_copy", pmod(xxhash64("a", "b"), n_copies))
            .drop("node", "n_copies")
        )
    for side in ("a", "b"):
        side_texts = salted_texts.toDF(side, f"{side}_copy", f"{side}_text")
        pairs = pairs.join(side_texts.hint("merge"), [side, f"{side}_copy"])
    return pairs.select("a", "b", "a_text", "b_text")


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the `pairs` (a, b) whose `texts` (node, text) meet the threshold on full shingle sets."""

    def filter_similar_pairs(batch: pa.RecordBatch) -> dict:
        left = similarity.sets(batch["a_text"])
        right = similarity.sets(batch["b_text"])
        overlaps = [
            len(np.intersect1d(left[i], right[i], True)) for i in range(len(batch))
        ]
        is_similar = similarity.is_reached(np.array(overlaps), left.sizes, right.sizes)
        return {side: batch[side].filter(is_similar) for side in ("a", "b")}

    pair_texts = join_pair_texts(stage_and_release(pairs), texts)
    return stage_and_release(
        map_pieces(
            pair_texts, filter_similar_pairs, "a bigint, b bigint", ("a_text", "b_text")
        )
    )


def _extract_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return shingles that could be the rarest one shared with a similar text in another component.

    `n_left` is an upper bound on the overlap in that case: it counts that shingle and the text's
    more frequent shingles that also occur in other components. Each of the text's `n_shared`
    cross-component shingles flips one bit in its `parities` bitmap.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = similarity.sets(batch["text"])
        node_cols = {
            name: batch[name].take(shingle_sets.owners)
            for name in ("node", "component", "weight")
        }
        return node_cols | {
            "size": shingle_sets.sizes[shingle_sets.owners],
            "shingle": shingle_sets.values.view(np.int64),
        }

    schema = "node bigint, component bigint, weight bigint, size bigint, shingle bigint"
    shingles = stage_and_release(map_pieces(texts, explode_shingles, schema))
    is_shared = F.min("component") != F.max("component")
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("n"), is_shared.alias("is_shared")
    )
    shared_shingles = stage_and_release(
        shingle_counts.where("is_shared").drop("is_shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n"), "shingle")
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = expr(f"pmod(shingle >> 6, {_PARITY_WORDS})")
    bit_mask = expr("1L << int(shingle & 63)")
    xor_masks = (
        when(word_index == i, bit_mask).otherwise(0) for i in range(_PARITY_WORDS)
    )
    bounds = {
        "n_left": row_number().over(frequency_window).cast("bigint"),
        "n_shared": count("*").over(node_window),
        "parities": array(*(bit_xor(mask).over(node_window) for mask in xor_masks)),
    }
    return (
        join_many_to_one(shingles, shared_shingles.hint("merge"), "shingle")
        .withColumns(bounds)
        .where(100 * col("n_left") >= similarity.percent * col("size"))
        .drop("n")
    )


def find_candidate_pairs(
    texts: DataFrame, similarity: SimilarityConfig, texts_per_partition: int = 5000
) -> DataFrame:
    """Return candidate pairs (a, b) of similar `texts` across components, with no false negatives.

    `texts` has the columns node, text, component and weight (the component size). Uses prefix
    filtering with a positional bound (Xiao, Wang, Lin and Yu, 2008). Boilerplate shared by many
    texts generates no pairs, because their rare shingles rule them out. For each shingle, the
    largest component appears on only one side of the join, so it is never joined to itself. Each
    shingle's texts are salted into partitions of about `texts_per_partition`, which spreads
    frequent shingles across tasks.

    Variants of one template that fall just below the threshold pass these filters. A bitmap filter
    prunes them within the join: the Hamming distance between two parity bitmaps is a lower bound on
    the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2017).
    """
    prefixes = with_group_totals(
        stage_result_and_cleanup(lambda: _extract_prefix_shingles(texts, similarity)),
        ["shingle"],
        ["node"],
        n_parts=ceil(count("*") / texts_per_partition),
        smallest=F.min("size"),
        largest_component=max_by("component", struct("weight", "component")),
    )
    candidate_prefixes = stage_and_release(
        prefixes.where(
            similarity.is_reached(col("n_left"), col("size"), col("smallest"))
        )
    )
    hamming_terms = map(
        "bit_count(own.parities[{0}] ^ other.parities[{0}])".format,
        range(_PARITY_WORDS),
    )
    parity_bound = expr(
        f"(own.n_shared + other.n_shared - {' - '.join(hamming_terms)}) div 2"
    )
    max_overlap = least("own.n_left", "other.n_left", parity_bound)
    salted_prefixes = candidate_prefixes.withColumn(
        "part", pmod(xxhash64("node"), "n_parts")
    )
    return (
        candidate_prefixes.where("component != largest_component")
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        .alias("own")
        .join(salted_prefixes.alias("other"), ["shingle", "part"])
        .where("own.component != other.component")
        .where(similarity.is_reached(max_overlap, col("own.size"), col("other.size")))
        .selectExpr(
            "least(own.node, other.node) AS a", "greatest(own.node, other.node) AS b"
        )
    )
