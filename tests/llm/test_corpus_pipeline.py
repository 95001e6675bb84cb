from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, lit

from corpus_pipeline import STAGES, run
from fitmill.llm.tables import read_table
from fitmill.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_clashing_columns_survive,
    make_df,
    make_random_text,
    with_clashing_columns,
)

TOXIC, QUOTING, ORIGINAL, NEAR_COPY, LEAKING = range(100, 105)


@pytest.fixture(scope="module")
def results(spark, data_root):
    """Return the input and each stage's output, for edge-case rows plus one test case per stage."""
    data_dir = str(data_root / "sf0.1")
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    # The toxic text is synthetic, built from words that the sample labels flag as toxic.
    injected_rows = [
        (TOXIC, "you stupid worthless idiot"),
        (QUOTING, f"as they said\n{SHARED_TEXT}"),
        (ORIGINAL, make_random_text(100, "original")),
        (NEAR_COPY, make_random_text(100, "original") + " and more"),
        (LEAKING, f"{make_random_text(50, 'leaking')} {benchmark_text}"),
    ]
    docs = with_clashing_columns(
        make_df(spark, EDGE_CASE_ROWS + injected_rows)
    ).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": (col("doc_id") % 2).cast("string"),
            "n_chars": length("text").cast("bigint"),
        }
    )
    docs_by_stage = {"input": docs}
    for name, apply_stage in STAGES:
        docs = docs_by_stage[name] = stage(apply_stage(spark, docs, data_dir))
    return docs_by_stage


def count_doc_ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


@pytest.mark.parametrize(
    "before, after, dropped",
    [
        ("input", "toxicity", [TOXIC]),
        ("toxicity", "line_dedup", [6, None]),
        ("line_dedup", "near_dedup", [5, NEAR_COPY]),
        ("near_dedup", "decontamination", [LEAKING]),
    ],
)
def test_each_stage_drops_expected_docs_and_preserves_schema(
    results, before, after, dropped
):
    assert count_doc_ids(results[before]) == count_doc_ids(results[after]) + Counter(
        dropped
    )
    assert results[after].dtypes == results["input"].dtypes


def test_later_stages_do_not_restore_duplicate_lines(results):
    quoting_doc = results["decontamination"].where(col("doc_id") == QUOTING).first()
    assert (quoting_doc.text, quoting_doc.n_chars) == ("as they said", 12)


def test_mixing_samples_each_document_at_most_twice(results):
    rows = results["mixing"].collect()
    assert max(Counter(row.text for row in rows).values()) == 2
    assert all(row.size > 0 for row in rows)
    assert_clashing_columns_survive(rows)


def test_run_cleans_up_intermediate_tables(spark, data_root):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    assert run(spark, str(data_root / "sf0.001")).count() > 0
    assert len(set(shared_dir.iterdir()) ^ paths_before) == 1


def test_empty_corpus_returns_empty_result(spark, empty_corpus_dir):
    assert run(spark, empty_corpus_dir).collect() == []
