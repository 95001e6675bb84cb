"""Test exact queries against their reference SQL, and all queries on empty tables."""

import pytest

from fitmill.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.texts_without_repeated_lines: queries_sql.TEXTS_WITHOUT_REPEATED_LINES_SQL,
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passage_digests: queries_sql.REPEATED_PASSAGE_DIGESTS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.pseudonymised_texts,
    queries.document_languages,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_sql(sample_dir, REFERENCE_SQL[query])
    )


@pytest.mark.parametrize("query", [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
