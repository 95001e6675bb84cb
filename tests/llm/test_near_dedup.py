import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from fitmill.llm.components import connected_components
from fitmill.llm.lsh_forest import LshForest
from fitmill.llm.near_dedup import find_duplicate_groups
from fitmill.llm.similarity import (
    SimilarityConfig,
    find_candidate_pairs,
    join_pair_texts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SHARED_TEXT, make_df, make_random_text

NODE_SCHEMA = "node bigint, text string, component bigint, weight bigint"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(texts):
    shingle_sets = enumerate(map(shingles, texts))
    return {
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 4 * len(a & b) >= 3 * len(a | b)
    }


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build a near-duplicate cluster, a chain, texts sharing a passage, and pairs at the threshold."""
    rng = random.Random(0)
    original = make_random_text(200, "original")
    passage = make_random_text(60, "passage")
    chain_text = make_random_text(400, "chain")
    documents = [
        original,
        original.upper(),
        *(apply_random_edits(original, i % 8, rng) for i in range(160)),
    ]
    documents += [" ".join(chain_text.split()[i : i + 100]) for i in range(0, 300, 12)]
    documents += [f"{passage} {make_random_text(5 + i % 30, i)}" for i in range(120)]
    for seed in range(30):
        words = make_random_text(44, f"pair {seed}").split()
        documents += [" ".join(words), " ".join(words[: 33 + seed % 2])]
    documents += ["a b", "A  b", "a b c", "É", "é"]
    rng.shuffle(documents)
    return documents


@pytest.mark.parametrize("forest", [LshForest(), LshForest(leaf_size=1)])
def test_duplicate_groups_match_brute_force(spark, texts, forest):
    labels = brute_force_components(range(len(texts)), brute_force_similar_pairs(texts))
    groups_df = find_duplicate_groups(make_df(spark, enumerate(texts)), forest=forest)
    assert sorted(
        groups_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    ) == [
        (i, len(shingles(text)), labels[i], labels[i] == i)
        for i, text in enumerate(texts)
    ]


def test_exact_bounds_prune_most_pairs_without_false_negatives(spark, texts):
    rows = [(i, text, i % 200, 1) for i, text in enumerate(texts)]
    nodes_df = make_df(spark, rows, NODE_SCHEMA)
    candidates = set(
        map(
            tuple,
            find_candidate_pairs(nodes_df, SimilarityConfig()).distinct().collect(),
        )
    )
    assert {
        (a, b) for a, b in brute_force_similar_pairs(texts) if (a - b) % 200
    } <= candidates
    assert len(candidates) < len(texts) ** 2 / 10


def test_chunking_frequent_shingles_yields_same_pairs(spark, texts):
    nodes_df = make_df(
        spark, [(i, text, i % 200, 1) for i, text in enumerate(texts)], NODE_SCHEMA
    )
    unchunked_df, chunked_df = (
        find_candidate_pairs(nodes_df, SimilarityConfig(), size)
        for size in (len(texts), 7)
    )
    assert Counter(chunked_df.collect()) == Counter(unchunked_df.collect())


def test_text_join_spreads_skewed_key_across_partitions(spark, configure):
    configure("adaptive.enabled", "false")
    pairs = [(i, 1000) for i in range(1000)] + [(0, 1), (1000, 1001)]
    nodes_df = make_df(
        spark, [(i, f"text {i}") for i in range(1002)], "node bigint, text string"
    )
    joined_df = join_pair_texts(
        make_df(spark, pairs, "a bigint, b bigint"), nodes_df, pairs_per_copy=10
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [(a, b, f"text {a}", f"text {b}") for a, b in pairs]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert max(Counter(row.task for row in rows).values()) < len(pairs) / 3


def test_variants_without_their_template_yield_few_candidate_pairs(spark):
    rng = random.Random(1)
    template = make_random_text(400, "template")
    variants = [apply_random_edits(template, 9, rng) for _ in range(200)]
    rows = [(i, text, i, 1) for i, text in enumerate(variants)]
    candidates = set(
        map(
            tuple,
            find_candidate_pairs(
                make_df(spark, rows, NODE_SCHEMA), SimilarityConfig()
            ).collect(),
        )
    )
    assert brute_force_similar_pairs(variants) <= candidates and len(candidates) < len(
        variants
    )


def test_root_collision_rate_matches_lsh_probability():
    word_lists = [make_random_text(44, seed).split() for seed in range(500)]
    texts = pa.array(
        [" ".join(words[:end]) for words in word_lists for end in (44, 34)]
    )
    roots = np.array(LshForest().labels(SimilarityConfig().sets(texts))[0].to_pylist())
    collisions = (roots[::2] == roots[1::2]).sum(axis=1)
    probability = 0.75**4
    assert collisions.mean() == pytest.approx(32 * probability, rel=0.05)
    assert collisions.var() == pytest.approx(
        32 * probability * (1 - probability), rel=0.25
    )


def test_dense_regions_are_searched_deeper_and_yield_few_neighbours(spark):
    dense = [(i, [5], [i << 20]) for i in range(400)]
    sparse = [(1000 + i, [i // 3], [i << 24]) for i in range(12)]
    labelled_df = make_df(
        spark, dense + sparse, "node bigint, roots array<bigint>, paths array<bigint>"
    )
    rows = {row.node: row for row in LshForest().neighbours(labelled_df).collect()}
    assert rows[1003][1:] == (4, [1004, 1005], None)
    assert rows[20][1:] == (6, [21], 5)


def test_assigns_groups_to_edge_case_rows(spark):
    rows = (
        find_duplicate_groups(make_df(spark, EDGE_CASE_ROWS))
        .drop("doc_order", "text_hash")
        .collect()
    )
    component_ids = [
        5 if text == SHARED_TEXT else doc_id for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, rows)) == Counter(
        (doc_id, len(shingles(text)), component_id, component_id == doc_id)
        for (doc_id, text), component_id in zip(EDGE_CASE_ROWS, component_ids)
    )


def test_finds_connected_components_across_many_tasks(spark):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 700)
    path = zip(nodes[:300], nodes[1:300])
    star = ((nodes[300], node) for node in nodes[301:600])
    edges = [*path, *star, *zip(nodes[600::2], nodes[601::2])]
    components_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task=60
    )
    assert sorted(components_df.collect()) == sorted(
        brute_force_components(nodes, edges).items()
    )
