import random
from collections import Counter

import pytest

from fitmill.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_clashing_columns_survive,
    make_df,
    make_random_text,
    with_clashing_columns,
)


def brute_force_dedup_windows(texts, width):
    seen = set()
    for text in texts:
        words, removed = text.split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield [word for i, word in enumerate(words) if i not in removed], sorted(
            removed
        )


def make_overlapping_texts():
    """Build excerpts of one passage, duplicates, self-repeating texts and small-vocabulary texts."""
    rng = random.Random(0)
    passage = make_random_text(80, "passage").replace("w1", "é").split()
    texts = [
        f"{make_random_text(i % 7, i)} {rng.choice([' ', '\n', '\t ']).join(passage[start : start + size])}"
        for i in range(80)
        for start, size in [(rng.randrange(60), rng.randrange(15, 45))]
    ]
    texts += [
        make_random_text(19, "short"),
        make_random_text(20, "just long enough"),
        "la " * 70,
        "a b c " * 30,
    ] * 2
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(60))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "passages",
    [
        PassageDedupConfig(),
        PassageDedupConfig(stretches_per_shard=5),
        PassageDedupConfig(6, 3, stretches_per_shard=20),
    ],
)
def test_removes_exactly_the_words_in_repeated_windows(spark, passages):
    texts = make_overlapping_texts()
    result_df = remove_repeated_passages(
        make_df(spark, enumerate(texts)).repartition(3), passages
    )
    actual = [
        (text.split(), [i for first, last in spans for i in range(first, last + 1)])
        for _, text, spans in sorted(result_df.collect())
    ]
    assert actual == list(brute_force_dedup_windows(texts, passages.window_words))


def test_removes_only_later_duplicates_in_edge_case_rows(spark):
    documents_df = make_df(
        spark, [*EDGE_CASE_ROWS, (50, f"before\n\n{LONG_TEXT} after  all")]
    )
    rows = remove_repeated_passages(with_clashing_columns(documents_df)).collect()
    expected = [
        (doc_id, "" if text == SHARED_TEXT and doc_id != 5 else text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected.append((50, "before\n\nafter  all"))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert_clashing_columns_survive(rows)
