"""FracMinHash document sketches, implemented with built-in Spark functions.

A sketch contains every shingle hash in the lowest `fraction` of the hash range. Sketch size scales
with text length and the same shingles are sampled in every text, so, unlike fixed-size sketches,
these can detect containment, such as a paragraph within a book. The sketch of multiple texts is the
union of their sketches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from comeback.llm.frames import sanitize_text, split_words

DEFAULT_SKETCH_FRACTION = 1 / 8
SHINGLE_WORDS = 5

_HASH_RANGE = 1 << 60


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    return int(fraction * _HASH_RANGE)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it inside a lambda."""
    return transform(array(value), func)[0]


def _select_sketch_hashes(hashes: Column, fraction: float) -> Column:
    def filter_by_threshold(values: Column) -> Column:
        max_hash = greatest(array_min(values), lit(_hash_threshold(fraction) - 1))
        return _bind_once(
            max_hash, lambda limit: F.filter(values, lambda value: value <= limit)
        )

    return sort_array(array_distinct(_bind_once(hashes, filter_by_threshold)))


def sketch(
    text: Column,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Hash each shingle of `shingle_words` words and return the sorted hashes below the threshold.

    A shorter text is treated as one shingle. If no hash is below the threshold, the minimum hash is
    kept so that short texts remain distinguishable. The sketch is empty only if the text is null or
    has no words.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, shingle_words)), 4
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array().cast("array<long>"))

    return _select_sketch_hashes(_bind_once(split_words(text), hash_shingles), fraction)


def merge(
    left: Column, right: Column, fraction: float = DEFAULT_SKETCH_FRACTION
) -> Column:
    """Union two sketches, downsampling if `fraction` is lower than the one they were built with."""
    return _select_sketch_hashes(concat(left, right), fraction)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two sketched texts. Return 1 if neither has any words."""
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, fraction: float = DEFAULT_SKETCH_FRACTION
) -> Column:
    """Estimate the proportion of shingles in `query` that also occur in `reference`.

    Return null if `query` is so short that none of its hashes is below the threshold.
    """
    has_sampled_hash = get(query, 0) < _hash_threshold(fraction)
    return when(has_sampled_hash, size(array_intersect(query, reference)) / size(query))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 15 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 15, "0")), "")


def sketch_documents(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the `sketch` of the full text in `text_col` as `output_col`, without a shuffle.

    All rows are preserved, including duplicates. Identical texts get identical sketches, and null
    is treated as empty. An existing `output_col` is replaced, and empty input yields an empty result.
    """
    return docs.withColumn(
        output_col, sketch(sanitize_text(text_col), fraction, shingle_words)
    )
