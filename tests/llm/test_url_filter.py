import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fitmill.errors import InputError
from fitmill.llm.queries import URL_RULES
from fitmill.llm.url_filter import RuleTrie, apply_url_rules
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_df,
    with_clashing_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"
HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.text("ab/", max_size=5)

# Synthetic URLs mapped to their expected host, path, rule and verdict.
EXPECTED_BY_URL = {
    "https://WWW.Example.NET/en/1?a=/b": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?x=/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/de/": ("example.net:80", "/de/", None, "allow"),
    "x://É.example.com/de/#://a.org/fr/": (
        "É.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "://org/fr/\n"
    + "a/" * 50_000: ("org", "/fr/\n" + "a/" * 50_000, "org/fr/", "allow"),
    "example.net/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from(["allow", "block"]))), HOSTS, PATHS
)
def test_trie_finds_longest_matching_rule(rules, host, path):
    matches = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    assert RuleTrie(rules).best_match(host, path) == max(matches, default=None)


@pytest.mark.parametrize("rules_per_trie", [1000, 3])
def test_edge_case_urls_get_same_verdicts_with_single_or_sharded_trie(
    spark, rules_per_trie
):
    urls_df = make_df(
        spark, [(url,) for url in EXPECTED_BY_URL] * 2, "url string"
    ).withColumn("rule", lit(1))
    rules_df = make_df(spark, URL_RULES * 2, RULE_SCHEMA)
    rows = apply_url_rules(
        with_clashing_columns(urls_df), rules_df, rules_per_trie=rules_per_trie
    ).collect()
    assert len(rows) == 2 * len(EXPECTED_BY_URL)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED_BY_URL
    assert_clashing_columns_survive(rows)


def test_uses_default_verdict_without_rules(spark):
    urls_df = make_df(spark, [("http://example.net/",)], "url string")
    assert (
        apply_url_rules(urls_df, make_df(spark, [], RULE_SCHEMA), "block")
        .first()
        .verdict
        == "block"
    )


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("net", "/", "maybe"), ("net", "/", None)]
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(InputError):
        apply_url_rules(
            make_df(spark, [], "url string"), make_df(spark, [rule], RULE_SCHEMA)
        )
