"""Allow or block URLs by host and path using a broadcast trie.

The trie is keyed by host labels in reverse order, followed by path segments. A single traversal
finds every rule that matches a URL, regardless of the number of rules.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    translate,
)

from fitmill.errors import InputError
from fitmill.llm.documents import with_derived_columns
from fitmill.llm.tasks import fold_over_shards, sanitize_utf8, share

_VERDICTS = ("allow", "block")

# A path segment includes its trailing slash.
_SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")

_MATCH_TYPE = "struct<length: int, host_length: int, verdict: string, rule: string>"
_MATCH_FIELDS = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


class _RuleMatch(NamedTuple):
    """A matching rule. The match that compares greater takes precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str


@dataclass(slots=True)
class _TrieNode:
    """Node with children keyed by host label or path segment, and rules keyed by path suffix.

    The suffix is the part of a rule's path after its last slash.
    """

    subdomains: dict[str, Self] = field(default_factory=dict)
    folders: dict[str, Self] = field(default_factory=dict)
    rules: dict[str, _RuleMatch] = field(default_factory=dict)
    longest_rest: int = -1

    def along_path(self, segments: list[str]) -> Iterator[_RuleMatch]:
        node = self
        for segment in segments:
            for end in range(min(len(segment), node.longest_rest) + 1):
                if match := node.rules.get(segment[:end]):
                    yield match
            if (node := node.folders.get(segment)) is None:
                return


class RuleTrie:
    """Trie of (host, path, verdict) rules for longest-match lookup."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root = _TrieNode()
        for host, path, verdict in rules:
            node = self._root
            for label in reversed(host.split(".")):
                node = node.subdomains.setdefault(label, _TrieNode())
            *folders, suffix = path.split("/")
            for folder in folders:
                node = node.folders.setdefault(f"{folder}/", _TrieNode())
            match = _RuleMatch(len(host) + len(path), len(host), verdict, host + path)
            node.rules[suffix] = max(match, node.rules.get(suffix, match))
            node.longest_rest = max(node.longest_rest, len(suffix))

    def best_match(self, host: str, path: str) -> _RuleMatch | None:
        node = self._root
        matches = []
        segments = [*_SEGMENT_PATTERN.findall(path), ""]
        for label in reversed(host.split(".")):
            if (node := node.subdomains.get(label)) is None:
                break
            matches.extend(node.along_path(segments))
        return max(matches, default=None)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(sanitize_utf8(col("url")), "://([^/?#]*)([^?#]*)", group)


def _update_best_matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    trie = share(pages.sparkSession, RuleTrie(rules.collect()))

    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(trie.value.best_match, hosts.to_pylist(), paths.to_pylist())
        return pa.array(list(matches), _MATCH_FIELDS)

    shard_match = arrow_udf(match_urls, _MATCH_TYPE)("host", "path")
    return pages.withColumn("rule", greatest("rule", shard_match))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_trie: int = 200_000,
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and a `verdict`.

    `rules` has the columns `host`, `path` and `verdict` ("allow" or "block"). A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, then the one with the longer host, then "block". If none matches, `rule` is null
    and the verdict is `default`. Rule sets larger than `rules_per_trie` are hash-partitioned across
    several tries.

    The host runs from the first "://" to "/", "?" or "#", with A-Z lowercased, and the path from
    there to "?" or "#". Both are empty if the URL is null or has no "://". Rows are evaluated
    independently, including duplicates. Output columns overwrite those of the same name.
    """
    normalized_rules = rules.select(
        _lower_ascii(col("host")).alias("host"), coalesce("path", lit("")), "verdict"
    ).toDF("host", "path", "verdict")
    is_valid = (col("host") != "") & col("verdict").isin(*_VERDICTS)
    n_rules, n_valid = normalized_rules.select(count("*"), count_if(is_valid)).first()
    if n_valid < n_rules or default not in _VERDICTS:
        raise InputError(
            "every rule needs a host, and a verdict must be 'allow' or 'block'"
        )
    parsed = pages.withColumns(
        {
            "host": _lower_ascii(_extract_url_part(1)),
            "path": _extract_url_part(2),
            "rule": lit(None).cast(_MATCH_TYPE),
        }
    )
    shard_key = concat("host", "path")
    n_shards = n_rules / rules_per_trie
    matched = fold_over_shards(
        parsed, normalized_rules.distinct(), shard_key, n_shards, _update_best_matches
    )
    return with_derived_columns(
        matched,
        col("rule"),
        lambda best: {
            "rule": best["rule"],
            "verdict": coalesce(best["verdict"], lit(default)),
        },
    )
