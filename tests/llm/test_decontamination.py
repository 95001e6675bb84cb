import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from fitmill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from fitmill.llm.queries import benchmark_leaks
from fitmill.llm.tables import read_table
from fitmill.llm.wand import InvertedIndex
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    make_random_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"
ITEMS = [
    (
        i,
        f"what is {make_random_text(10 + 8 * i, f'q{i}')}",
        make_random_text(6, f"a{i}"),
    )
    for i in range(12)
]


def get_item_text(item_id):
    return f"{ITEMS[item_id][1]} {ITEMS[item_id][2]}"


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_wand_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    has_term = rng.random((60, 150)) < rng.random((60, 1)) ** 3
    impacts = has_term * rng.random(has_term.shape) ** 4
    queries = rng.random((200, 60)) < 0.1
    terms, items = np.nonzero(has_term)
    index = InvertedIndex(terms, items, impacts[terms, items], block_size)
    query_ids, query_terms = np.nonzero(queries)
    term_ids = index.vocabulary.find(query_terms.astype(np.uint64))
    hits = sorted(index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0]))
    scores = queries @ impacts
    assert [[query, item] for query, item, _ in hits] == np.argwhere(
        scores >= 1
    ).tolist()
    assert [score for _, _, score in hits] == pytest.approx(scores[scores >= 1])


@pytest.mark.parametrize("terms_per_index", [10**6, 300])
def test_detects_leaks_regardless_of_position_or_formatting(spark, terms_per_index):
    perturbed_text = " ".join(
        "other" if i % 9 == 8 else word
        for i, word in enumerate(get_item_text(5).split())
    )
    expected = {
        f"{make_random_text(offset, offset)} {get_item_text(0)} {make_random_text(70, 0)}": [
            0
        ]
        for offset in range(100)
    }
    expected |= {
        f"{LONG_TEXT} {get_item_text(11)}": [11],
        get_item_text(1).upper().replace(" ", ",\n") + " " + get_item_text(2): [1, 2],
        perturbed_text: [5],
        ITEMS[0][1]: [0],
        " ".join(get_item_text(9).split()[30:43]): [9],
        " ".join(get_item_text(9).split()[30:42]): [],
        ITEMS[0][2]: [],
        " ".join(reversed(get_item_text(3).split())): [],
    }
    items = make_df(spark, ITEMS, ITEM_SCHEMA)
    result_df = find_leaks(
        make_df(spark, enumerate(expected)), items, terms_per_index=terms_per_index
    )
    leaks_by_text = {row.text: row.leaks for row in result_df.collect()}
    assert {
        text: [leak.item_id for leak in leaks] for text, leaks in leaks_by_text.items()
    } == expected

    terms = [
        list(pairwise(get_item_text(item_id).split())) for item_id in range(len(ITEMS))
    ]
    doc_freq = Counter(sum(terms, []))
    mean_length = len(sum(terms, [])) / len(terms)
    bm25_weights = [
        math.log(1 + (len(terms) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        * 2.2
        / (1 + 1.2 * (0.25 + 0.75 * len(terms[0]) / mean_length))
        for term in pairwise(ITEMS[0][1].split())
    ]
    assert leaks_by_text[ITEMS[0][1]] == [
        (0, pytest.approx(sum(bm25_weights)), 1.0, 0.0)
    ]


def test_preserves_clean_documents_with_edge_case_inputs(spark):
    items = [
        (1, None, None),
        (2, "", ""),
        (3, "one", None),
        (None, None, get_item_text(4)),
        *ITEMS[:1] * 2,
    ]
    docs = with_clashing_columns(
        make_df(
            spark, [*EDGE_CASE_ROWS, (None, get_item_text(4)), (20, get_item_text(0))]
        )
    )
    clean_docs = drop_contaminated(docs, make_df(spark, items, ITEM_SCHEMA))
    assert clean_docs.collect() == docs.collect()[:-2]
    assert (
        drop_contaminated(docs, make_df(spark, [], ITEM_SCHEMA)).count() == docs.count()
    )


def test_detects_cjk_and_thai_leaks_and_logs_short_item_count(spark, caplog):
    # Synthetic benchmark items.
    items = [
        (1, "小明有三个苹果，又买了五个，一共有几个？", "八个。"),
        (2, "赤い箱にはボールがいくつ入っていますか。", "七つです。"),
        (3, "แมวสีดำนอนอยู่ที่ไหน", None),
        (4, "你好！", None),
        (5, "too short", None),
    ]
    expected = {
        f"今天的练习题是{items[0][1]}{items[0][2]}请大家记住": [1],
        "小明有三个苹果,又买了\n五个 一共有几个?": [1],
        f"問題{items[1][1]}": [2],
        f"คำถาม{items[2][1]}ครับ": [3],
        "小明今天去了学校，没有买苹果。": [],
    }
    result_df = find_leaks(
        make_df(spark, enumerate(expected)), make_df(spark, items, ITEM_SCHEMA)
    )
    assert dict(result_df.select("text", "leaks.item_id").collect()) == expected
    assert "2 items have under 4 words" in caplog.text


def test_split_uses_last_sentence_as_answer(spark):
    texts = ["Add 1.5 and 2. How much? It is 3.5.", "No answer. ", "Top\nbottom", None]
    items = split_question_answer(
        make_df(spark, enumerate(texts), "item_id bigint, text string")
    )
    assert [row[1:] for row in items.collect()] == [
        ("Add 1.5 and 2. How much? ", "It is 3.5."),
        ("No answer. ", ""),
        ("Top\n", "bottom"),
        (None, None),
    ]


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    documents = read_table(spark, sample_dir, "documents").collect()
    expected_ids = {
        row.doc_id for row in documents if any(item in row.text for item in items)
    }
    flagged = benchmark_leaks(spark, sample_dir).where("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
