"""FracMinHash sketches of documents (Irber et al., 2022).

A sketch holds every shingle hash that falls in the lowest 1/`scale` of the hash range. Its size
grows with the text, and shingles are sampled consistently across texts. Sketches can therefore be
merged by union and, unlike fixed-size sketches, can detect that a book contains a paragraph.

All operations are implemented as column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    xxhash64,
)

from fitmill.functions.arrays import let

DEFAULT_SCALE = 8


def _downsample_hashes(hashes: Column, scale: int) -> Column:
    if scale < 1:
        raise ValueError(f"scale must be positive, not {scale}")

    def filter_by_threshold(candidates: Column) -> Column:
        threshold = greatest(array_min(candidates), lit((2**63 - 1) // scale))
        return let(
            threshold, lambda max_hash: F.filter(candidates, lambda x: x <= max_hash)
        )

    return sort_array(array_distinct(let(hashes, filter_by_threshold)))


def sketch(text: Column, scale: int = DEFAULT_SCALE, shingle_words: int = 5) -> Column:
    """Return the sampled shingle hashes of the full text in ascending order.

    Whitespace is normalised. A text shorter than `shingle_words` forms a single shingle, and a null
    or blank text has an empty sketch. If no hash is below the threshold, the smallest is kept. That
    distinguishes a short text from other short texts, but will not match the sketch of a long one.
    """

    def hash_shingles(hashes: Column) -> Column:
        def hash_shingle(first_hash: Column, index: Column) -> Column:
            next_hashes = (
                get(hashes, index + offset) for offset in range(1, shingle_words)
            )
            return shiftrightunsigned(xxhash64(first_hash, *next_hashes), 1)

        n_shingles = greatest(size(hashes) - shingle_words + 1, lit(1))
        return transform(F.slice(hashes, 1, n_shingles), hash_shingle)

    # Splitting on a literal character causes far less GC pressure than regex-matching every word.
    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    word_hashes = coalesce(transform(words, lambda word: xxhash64(word)), array())
    return _downsample_hashes(let(word_hashes, hash_shingles), scale)


def merge_sketches(left: Column, right: Column, scale: int = DEFAULT_SCALE) -> Column:
    """Return the union of two sketches at `scale`, which may be coarser than the input scales."""
    return _downsample_hashes(concat(left, right), scale)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    An empty `query` scores 1 if `reference` is also empty, and 0 otherwise.
    """
    fraction = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity, returning 1 if both sketches are empty."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda x: lpad(F.hex(x), 16, "0")), ""))


def sketch_from_hex(hex_string: Column) -> Column:
    """Decode a sketch encoded by `sketch_to_hex`."""
    hex_hashes = regexp_extract_all(hex_string, lit(".{16}"), 0)
    return transform(hex_hashes, lambda hex_hash: conv(hex_hash, 16, 10).cast("bigint"))


def fingerprint_documents(
    documents: DataFrame,
    scale: int = DEFAULT_SCALE,
    text_col: str = "text",
    output_col: str = "sketch",
) -> DataFrame:
    """Add a sketch column computed from each row's text alone, without a shuffle."""
    return documents.withColumn(output_col, sketch(col(text_col), scale))
