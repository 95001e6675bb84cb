"""Corpus-wide deduplication of runs of lines using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest hash of every window of lines as
a fingerprint. Equal windows have equal minima, so a repeated run that fills a window always shares
a fingerprint with its first occurrence. Positions are joined on their fingerprints, and each match
is extended in both directions to verify which of the surrounding windows are duplicates.

A line can be a whole paragraph, so narrower windows also qualify if they contain enough words. A
single line with enough words is a window of width one, and therefore always a fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fitmill.functions.arrays import let
from fitmill.llm.documents import (
    DOCUMENT_KEY,
    WHITESPACE_PATTERN,
    key_columns,
    join_on_document_key,
    remove_spans,
)
from fitmill.operators.joins import with_group_totals
from fitmill.workspace import stage_and_release

_LINE_WHITESPACE = " \t\x0b\x0c\r"


def _hash_lines(text: Column, min_words: int) -> Column:
    """Return each non-blank line's number, hash and word count (capped at `min_words`)."""
    trimmed_lines = transform(
        split(text, "\n"), lambda line: btrim(line, lit(_LINE_WHITESPACE))
    )

    def hash_line(line: Column, line_number: Column) -> Column:
        line_info = struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            size(split(line, f"{WHITESPACE_PATTERN}+", min_words)).alias("n_words"),
        )
        return when(line != "", line_info)

    return array_compact(transform(trimmed_lines, hash_line))


def _window_starts(items: Column, width: int) -> Column:
    return when(size(items) >= width, sequence(lit(1), size(items) - width + 1))


def _line_windows(lines: Column, min_run: int, min_words: int) -> Column:
    """Return the `start` and `width` of every qualifying window.

    A window qualifies if it has `min_run` lines, or fewer lines with at least `min_words` words.
    """

    def build_windows(width: int) -> Column:
        def has_enough_words(start: Column) -> Column:
            return (
                sum(lines[start + offset - 1]["n_words"] for offset in range(width))
                >= min_words
            )

        def to_window_struct(start: Column) -> Column:
            return struct(start.alias("start"), lit(width).alias("width"))

        starts = _window_starts(lines, width)
        if width < min_run:
            starts = F.filter(starts, has_enough_words)
        return transform(starts, to_window_struct)

    return flatten(array_compact(array(*map(build_windows, range(1, min_run + 1)))))


def _winnow(lines: Column, min_run: int, min_words: int) -> Column:
    """Return the window minima as fingerprints, each with the lines its windows can cover."""

    def find_leftmost_minimum(window: Column) -> Column:
        hashes = F.slice(lines, window["start"], window["width"])["hash"]
        return (window["start"] + array_position(hashes, array_min(hashes)) - 1).cast(
            "int"
        )

    def build_fingerprint(position: Column) -> Column:
        start = greatest(position - min_run + 1, lit(1))
        return struct(
            element_at(lines, position)["hash"].alias("fingerprint"),
            F.slice(lines, start, position + min_run - start).alias("around"),
        )

    positions = array_distinct(
        transform(_line_windows(lines, min_run, min_words), find_leftmost_minimum)
    )
    return transform(positions, build_fingerprint)


def find_repeated_line_runs(
    documents: DataFrame, min_run: int = 3, min_words: int = 8
) -> DataFrame:
    """Find every window of lines that duplicates an earlier one.

    Return the `DOCUMENT_KEY` columns and the window's `first` and `last` line numbers.
    """
    if min(min_run, min_words) < 1:
        raise ValueError(
            f"min_run and min_words must be positive, not {min_run} and {min_words}"
        )
    hashed_lines = _hash_lines(col("text"), min_words)
    fingerprints = let(hashed_lines, lambda lines: _winnow(lines, min_run, min_words))
    positions = stage_and_release(
        documents.select(*key_columns(), inline(fingerprints))
    )
    matches = with_group_totals(
        positions, ["fingerprint"], DOCUMENT_KEY, n=count("*")
    ).where("n > 1")
    run = F.slice("around", "start", "width")
    candidates = stage_and_release(
        matches.select("*", inline(_line_windows(col("around"), min_run, min_words)))
        .where(array_min(run["hash"]) == col("fingerprint"))
        .select(
            *DOCUMENT_KEY,
            "fingerprint",
            xxhash64(run["hash"]).alias("content"),
            run[0]["number"].alias("first"),
            element_at(run, -1)["number"].alias("last"),
        )
    )
    sort_key = struct(*DOCUMENT_KEY, "first")
    with_earliest = with_group_totals(
        candidates, ["fingerprint", "content"], DOCUMENT_KEY, earliest=F.min(sort_key)
    )
    return with_earliest.where(sort_key > col("earliest")).select(
        *DOCUMENT_KEY, "first", "last"
    )


def remove_repeated_lines(
    documents: DataFrame,
    min_run: int = 3,
    count_as: str = "n_lines_removed",
    min_words: int = 8,
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, keeping the first occurrence.

    A run has at least `min_run` lines or at least `min_words` words, so it can be a single line.
    Occurrences are ordered by document, then by starting line in the original text. Lines are
    trimmed before comparison. Blank lines neither count towards a run nor interrupt it, and are
    removed with it. The `count_as` column holds the number of lines removed.

    No rows are dropped: a text that loses all its lines becomes empty, and a text without
    duplicate runs, including a null or empty one, is unchanged.
    """
    runs = find_repeated_line_runs(documents, min_run, min_words)
    spans = runs.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("first", "last")).alias("spans")
    )

    def remove_runs(match: Column) -> dict[str, Column]:
        deduplicated_text = array_join(
            remove_spans(split("text", "\n"), match["spans"]), "\n"
        )
        removed_lines = transform(
            match["spans"], lambda span: sequence(span["first"], span["last"])
        )
        return {
            "text": when(match.isNull(), col("text")).otherwise(deduplicated_text),
            count_as: coalesce(
                array_size(array_distinct(flatten(removed_lines))), lit(0)
            ),
        }

    return join_on_document_key(documents, stage_and_release(spans), remove_runs)
