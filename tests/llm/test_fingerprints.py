"""Test scaled sketches against exact shingle sets."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from comeback.llm import fingerprints
from comeback.llm.fingerprints import (
    estimate_containment,
    merge,
    estimate_jaccard,
    sketch,
    sketch_documents,
)
from tests.builders import make_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    split_words,
    with_conflicting_columns,
)

RNG = random.Random(4)


def shingles(text):
    words = split_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def sketch_pairs(spark, pairs, fraction=fingerprints.DEFAULT_SKETCH_FRACTION):
    pairs_df = make_df(spark, pairs, "a string, b string")
    return pairs_df.select(*(sketch(col(name), fraction).alias(name) for name in "ab"))


def test_estimates_are_exact_when_fraction_is_one(spark):
    texts = [
        *filter(shingles, EDGE_CASE_TEXTS),
        "a b c d e f g",
        "c d e f g h",
        "ab c d e f",
    ]
    pairs, (a, b) = [(left, right) for left in texts for right in texts], map(col, "ab")
    estimates = estimate_jaccard(a, b), estimate_containment(a, b, 1)
    actual = sketch_pairs(spark, pairs, 1).select(*estimates).collect()
    shingle_sets = [map(shingles, pair) for pair in pairs]
    assert actual == [
        (len(x & y) / len(x | y), len(x & y) / len(x)) for x, y in shingle_sets
    ]


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    text = lit(generate_text(RNG, 4_000))
    full_sketch, scaled_sketch = (
        spark.range(1).select(sketch(text, 1), sketch(text, 0.1)).first()
    )
    assert scaled_sketch == [value for value in full_sketch if value < 0.1 * 2**60]
    assert len(scaled_sketch) == pytest.approx(400, rel=0.2)


def test_containment_detects_passage_in_long_text(spark):
    passage = generate_text(RNG, 600)
    unrelated = generate_text(RNG, 600)
    long_text, (a, b) = f"{generate_text(RNG, 200_000)} {passage}", map(col, "ab")
    pairs_df = sketch_pairs(
        spark,
        [
            (passage, long_text),
            (f"{passage} {unrelated}", long_text),
            (unrelated, long_text),
        ],
    )
    full_match, half_match, no_match = pairs_df.select(
        estimate_containment(a, b), estimate_jaccard(a, b)
    ).collect()
    assert (
        full_match[0] == 1
        and half_match[0] == pytest.approx(0.5, abs=0.15)
        and no_match[0] < 0.05
    )
    assert full_match[1] < 0.01


def test_merged_sketches_equal_sketch_of_shingle_union(spark):
    text = generate_text(RNG, 300)
    pairs = [(text, generate_text(RNG, 300)), (text, "short"), ("a", "b"), ("a", None)]
    merged_from_scaled, merged_from_full = (
        sketch_pairs(spark, pairs, fraction).select(merge(col("a"), col("b"))).collect()
        for fraction in (fingerprints.DEFAULT_SKETCH_FRACTION, 1)
    )
    assert merged_from_scaled == merged_from_full


def test_edge_case_and_duplicate_texts_get_valid_fingerprints(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS * 2))
    sketched_df = sketch_documents(docs_df)
    sketch_col = col("sketch")
    assert sketched_df.columns == docs_df.columns
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(sketched_df))
    rows = collect_sorted(
        sketched_df.select(
            "doc_id",
            fingerprints.sketch_to_hex(sketch_col),
            estimate_jaccard(sketch_col, sketch_col),
        )
    )
    hex_sketches = [row[1] for row in rows]
    assert hex_sketches[: len(EDGE_CASE_TEXTS)] == hex_sketches[len(EDGE_CASE_TEXTS) :]
    assert (
        hex_sketches[:3] == [""] * 3
        and len(set(hex_sketches)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert {row[2] for row in rows} == {1}
    assert sketch_documents(make_documents_df(spark, [])).collect() == []
