"""Near-duplicate document detection using an LSH forest over MinHash signatures.

1. Collapse documents with identical shingle sets into a single node.
2. Generate candidate pairs from the forest and verify each node's top candidates against the full
   shingle sets. This connects nearly every group at a cost linear in its size.
3. Verify the candidate pairs that still span different components. In buckets too dense for
   all-pairs comparison, exact bounds prune the pairs. Two similar sets that share a bucket in any
   tree therefore always end up in the same group, regardless of bucket size.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from fitmill.llm.components import connected_components, with_component
from fitmill.llm.documents import DOCUMENT_KEY, key_columns, select_distinct_documents
from fitmill.llm.lsh_forest import LshForest
from fitmill.llm.ragged import mix64
from fitmill.llm.similarity import SimilarityConfig, verify_pairs, find_candidate_pairs
from fitmill.llm.tasks import apply_text_udf, sanitize_utf8
from fitmill.operators.joins import with_group_totals
from fitmill.workspace import stage_and_release, stage_result_and_cleanup

_SKETCH_TYPE = "n_shingles bigint, set_hash bigint, set_check bigint, roots array<bigint>, paths array<bigint>"


def _sketch_documents(
    documents: DataFrame, similarity: SimilarityConfig, forest: LshForest
) -> DataFrame:
    """Compute each row's sketch and set `node` to the lowest `row_no` with the same shingle set."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        roots, paths = forest.labels(shingle_sets)
        fields = {
            "n_shingles": shingle_sets.sizes,
            "set_hash": shingle_sets.sums().view("int64"),
            "set_check": shingle_sets.with_values(mix64(shingle_sets.values))
            .sums()
            .view("int64"),
            "roots": roots,
            "paths": paths,
        }
        return pa.record_batch(fields).to_struct_array()

    # Hashing a single long is bijective, so the row IDs are unique and pseudorandomly ordered.
    row_no = xxhash64(monotonically_increasing_id()).alias("row_no")
    sketch_col = apply_text_udf(compute_sketches, _SKETCH_TYPE, col("text")).alias(
        "sketch"
    )
    rows = documents.select("doc_id", *key_columns(), sketch_col)
    sketches = stage_and_release(
        rows.select("doc_id", *DOCUMENT_KEY, row_no, "sketch.*")
    )
    digest_cols = ("set_hash", "set_check")
    return with_group_totals(
        sketches, digest_cols, ["row_no"], node=F.min("row_no")
    ).drop(*digest_cols)


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("a"),
        greatest(left_col, right_col).alias("b"),
    ]


def _aggregate_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Return one row per candidate pair, summing depth over the trees where the pair collides."""
    return (
        neighbours.withColumn("partner", explode("partners"))
        .groupBy(*_canonical_pair("node", "partner"))
        .agg(F.sum("depth").alias("depth"), (count("crowd") > 0).alias("in_crowd"))
    )


def _select_top_pairs(candidates: DataFrame, dense_buckets: DataFrame) -> DataFrame:
    """Pair each node with its top candidate and with the centre of each of its dense buckets.

    Edited copies are more similar to their original than to each other, and the original is taken
    to be the node with the greatest total depth across dense buckets.
    """
    best_pairs = candidates.groupBy("b").agg(
        max_by("a", struct("depth", "a")).alias("a")
    )
    node_depths = dense_buckets.groupBy("node").agg(
        F.sum("depth").alias("depth"), explode(collect_list("crowd")).alias("crowd")
    )
    centre_node = max_by("node", struct("depth", "node"))
    with_centres = with_group_totals(
        node_depths, ["crowd"], ["node"], centre=centre_node
    )
    centre_pairs = with_centres.where("node != centre").select(
        *_canonical_pair("node", "centre")
    )
    return best_pairs.unionByName(centre_pairs).distinct()


def _find_unresolved_nodes(
    dense_buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return nodes in dense buckets that span multiple components, with a count per component."""
    labelled = stage_and_release(with_component(dense_buckets, components))
    is_mixed = F.min("component") != F.max("component")
    flagged = with_group_totals(labelled, ["crowd"], ["node"], is_mixed=is_mixed)
    nodes = flagged.where("is_mixed").select("node", "component").distinct()
    return with_group_totals(nodes, ["component"], ["node"], weight=count("*"))


def _find_components(
    documents: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    forest: LshForest,
) -> DataFrame:
    neighbours = stage_and_release(forest.neighbours(sketches))
    candidates = stage_and_release(_aggregate_candidate_pairs(neighbours))
    dense_buckets = neighbours.where("crowd IS NOT NULL").select(
        "node", "crowd", "depth"
    )

    candidate_nodes = neighbours.select(
        explode(array_append("partners", col("node"))).alias("node")
    )
    keys = sketches.select("node", *DOCUMENT_KEY).join(
        candidate_nodes.distinct(), "node"
    )
    candidate_docs = select_distinct_documents(documents.select("doc_id", "text"), keys)
    texts = stage_and_release(
        candidate_docs.select("node", sanitize_utf8(col("text")).alias("text"))
    )

    edges = verify_pairs(
        _select_top_pairs(candidates, dense_buckets), texts, similarity
    )
    components = connected_components(edges)

    sparse_pairs = candidates.where("NOT in_crowd")
    for side in ("a", "b"):
        sparse_pairs = with_component(sparse_pairs, components, side, f"{side}_group")
    dense_pairs = find_candidate_pairs(
        texts.join(_find_unresolved_nodes(dense_buckets, components), "node"),
        similarity,
    )
    unresolved_pairs = (
        sparse_pairs.where("a_group != b_group")
        .select("a", "b")
        .union(dense_pairs)
        .distinct()
    )
    return connected_components(
        edges.union(verify_pairs(unresolved_pairs, texts, similarity))
    )


def find_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return doc_id, `DOCUMENT_KEY`, n_shingles, component_id and a `kept` flag for each row.

    A group is a connected component of the similarity graph. Its first document is kept and
    provides the `component_id`, which is null only if no member has an ID. Null, empty or blank
    texts have no shingles and form singleton groups. Exact duplicate rows get the same `kept` flag.
    """
    sketches = stage_result_and_cleanup(
        lambda: _sketch_documents(documents, similarity, forest)
    )
    non_blank = sketches.where("n_shingles > 0")

    def assign_components() -> DataFrame:
        components = _find_components(
            documents, non_blank.where("node = row_no"), similarity, forest
        )
        return with_component(non_blank.drop("roots", "paths"), components)

    sort_key = struct(*DOCUMENT_KEY, "doc_id")
    grouped = with_group_totals(
        stage_result_and_cleanup(assign_components),
        ["component"],
        ["row_no"],
        first=F.min(sort_key),
    )
    blank = sketches.where("n_shingles = 0").withColumn("first", sort_key)
    return grouped.unionByName(blank, allowMissingColumns=True).select(
        "doc_id",
        *DOCUMENT_KEY,
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return one unchanged row per group from `find_duplicate_groups`: its first document."""
    representatives = find_duplicate_groups(documents, similarity, forest).where("kept")
    return select_distinct_documents(
        documents, representatives.select(*DOCUMENT_KEY).distinct()
    )
