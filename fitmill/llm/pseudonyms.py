"""Format-preserving pseudonymisation of PII in text.

Each value is validated, then permuted among the valid values of its format by a keyed Feistel
network. The mapping is one-to-one and deterministic across documents and runs, and needs no lookup
table or shuffle. Only built-in DataFrame functions are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fitmill.functions.arrays import let
from fitmill.llm.documents import with_derived_columns
from fitmill.llm.feistel import permute
from fitmill.llm.personal_formats import PII_FORMATS, PiiFormat

# Don't match inside a longer word or number, but allow a time to follow a date.
_LEFT_BOUNDARY_PATTERN = r"(?<![0-9A-Za-z_])(?<!\d[.-])"
_RIGHT_BOUNDARY_PATTERN = r"(?:(?=T\d\d:)|(?![0-9A-Za-z_]|[.-]\d))"

# Every PII value contains one of these characters. Most texts have none and can be skipped.
_PREFILTER_PATTERN = "[0-9@]"


def _dispatch_by_kind(
    formats: Sequence[PiiFormat],
    kind: Column,
    build_expr: Callable[[PiiFormat], Column],
) -> Column:
    return coalesce(*(when(kind == fmt.kind, build_expr(fmt)) for fmt in formats))


def _detect_kind(formats: Sequence[PiiFormat], value: Column) -> Column:
    """Return the kind of the first format that matches and validates `value`, or null."""

    def match_format(fmt: PiiFormat) -> Column:
        return when(
            value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), fmt.kind)
        )

    return coalesce(*map(match_format, formats))


def _replace_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], undo: bool
) -> Column:
    """Return a struct of the rewritten `text` and replaced `kinds`, or null if nothing matches."""
    if not key:
        raise ValueError("the key must not be empty")
    pattern = f"{_LEFT_BOUNDARY_PATTERN}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY_PATTERN}"

    def pseudonymise_value(value: Column, kind: Column) -> Column:
        permuted = let(
            _dispatch_by_kind(formats, kind, lambda fmt: fmt.symbols(value)),
            lambda symbols: permute(
                symbols["value"], symbols["radix"], key, kind, undo
            ),
        )
        formatted = let(
            permuted,
            lambda symbols: _dispatch_by_kind(
                formats, kind, lambda fmt: fmt.written(value, symbols)
            ),
        )
        return when(kind.isNull(), value).otherwise(formatted)

    def rebuild_text(values: Column, kinds: Column) -> Column:
        replacements = zip_with(values, kinds, pseudonymise_value)
        parts = zip_with(
            split(text, pattern),
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        )
        replaced_kinds = array_compact(kinds)
        return struct(
            array_join(parts, "").alias("text"), replaced_kinds.alias("kinds")
        )

    def replace_matches(values: Column) -> Column:
        kinds = transform(values, lambda value: _detect_kind(formats, value))
        return when(
            size(values) > 0,
            let(kinds, lambda bound_kinds: rebuild_text(values, bound_kinds)),
        )

    candidates = regexp_extract_all(text, lit(pattern), 0)
    return when(text.rlike(_PREFILTER_PATTERN), let(candidates, replace_matches))


def pseudonymise(
    documents: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    undo: bool = False,
) -> DataFrame:
    """Replace valid PII values in `text` and list their kinds, in order, in `replaced_kinds`.

    Values that fail validation, such as 30 February or a card number with a wrong check digit, are
    left unchanged. Texts without PII, including null and empty ones, are also unchanged and get an
    empty list. Each row is processed independently, including duplicates.

    `undo` restores the original values, so keep `key` secret. Its digest appears in the query plan,
    so anyone with access to plans or event logs can also reverse the pseudonyms.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "text": coalesce(result["text"], "text"),
            "replaced_kinds": coalesce(result["kinds"], array()),
        }

    return with_derived_columns(
        documents, _replace_pii(col("text"), key, formats, undo), build_columns
    )
