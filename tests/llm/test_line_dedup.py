import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from fitmill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_clashing_columns_survive,
    make_df,
    make_random_text,
    with_clashing_columns,
)


def brute_force_dedup_windows(texts, min_run):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - min_run + 1):
            window = nonblank_indices[start : start + min_run]
            content = tuple(lines[i].strip() for i in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        yield "\n".join(line for i, line in enumerate(lines) if i not in removed), len(
            removed
        )


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_winnowing_finds_every_repeated_run(spark, min_run):
    rng = random.Random(min_run)
    lines = ["a", "a", "a ", "\tb\r", "b", "c", "d", "e", "f", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    result_df = remove_repeated_lines(
        make_df(spark, enumerate(texts)).repartition(3), min_run
    )
    actual = [(row.text, row.n_lines_removed) for row in sorted(result_df.collect())]
    assert actual == list(brute_force_dedup_windows(texts, min_run))


def brute_force_dedup_runs(texts, min_run, min_words):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for first, last in combinations_with_replacement(nonblank_indices, 2):
            content = tuple(
                line.strip() for line in lines[first : last + 1] if line.strip()
            )
            is_run = (
                len(content) >= min_run or len(" ".join(content).split()) >= min_words
            )
            if is_run and content in seen:
                removed.update(range(first, last + 1))
            seen.add(content)
        yield "\n".join(line for i, line in enumerate(lines) if i not in removed), len(
            removed
        )


def run_line_dedup(spark, texts, **settings):
    result_df = remove_repeated_lines(
        make_df(spark, enumerate(texts)).repartition(3), **settings
    )
    return [(row.text, row.n_lines_removed) for row in sorted(result_df.collect())]


@pytest.mark.parametrize("min_run, min_words", [(3, 8), (5, 6)])
def test_runs_qualify_by_word_count_or_line_count(spark, min_run, min_words):
    rng = random.Random(min_run)
    lines = [make_random_text(1 + i % 9, i) for i in range(27)] + [
        "",
        " ",
        " a \t b\r",
        "a \t b",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)]
    actual = run_line_dedup(spark, texts, min_run=min_run, min_words=min_words)
    assert actual == list(brute_force_dedup_runs(texts, min_run, min_words))


def test_removes_duplicate_long_line_two_line_run_and_boilerplate(spark):
    passage = make_random_text(60, "passage")
    footer = make_random_text(9, "footer")
    two_lines = f"{make_random_text(4, 'upper')}\n{make_random_text(4, 'lower')}"
    cases = [
        *((text, (text, 0)) for text in (passage, two_lines, footer)),
        (f"before\n{passage}\nafter", ("before\nafter", 1)),
        (passage, ("", 1)),
        (two_lines, ("", 2)),
        *(
            (f"{make_random_text(12, i)}\n{footer}", (make_random_text(12, i), 1))
            for i in range(50)
        ),
    ]
    assert run_line_dedup(spark, [text for text, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_removes_only_later_duplicates_in_edge_case_rows(spark):
    rows = remove_repeated_lines(
        with_clashing_columns(make_df(spark, EDGE_CASE_ROWS))
    ).collect()
    expected = [
        (doc_id, "" if text == SHARED_TEXT and doc_id != 5 else text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert_clashing_columns_survive(rows)
