"""Test token IDs and counts against the reference tokenizer library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import queries
from comeback.llm.bpe import Encoder, broadcast_encoder
from comeback.llm.token_counts import (
    build_length_table,
    count_tokens,
    lookup_token_counts,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'''stmdaZé東🙂1٣½!.",
    "  ",
    "re",
    "ve",
    "ll",
]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>", "\N{COMBINING ACUTE ACCENT}"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str(), cache_entries=50)


@settings(max_examples=600, database=None, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=5))
def test_token_ids_match_reference_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in encoded]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(database=None, deadline=None)
@given(st.dictionaries(st.binary(min_size=1, max_size=15), st.integers(1, 15)))
def test_length_table_matches_only_stored_pre_tokens(lengths):
    table = build_length_table(
        pa.array(lengths, pa.binary()), np.array(list(lengths.values()))
    )
    lookup_keys = [
        b"?",
        *(key + suffix for key in lengths for suffix in (b"", b"\0", b"x" * 15)),
    ]
    assert lookup_token_counts(table, pa.array(lookup_keys)).tolist() == [
        lengths.get(key, 0) for key in lookup_keys
    ]


@pytest.mark.parametrize("table_entries", [0, 500])
def test_counts_are_exact_with_and_without_lookup_table(
    spark, tokenizer, table_entries
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        generate_text(rng, 300),
        generate_text(rng, 1_000, "zh") * 110,
    ]
    rows = [
        (n or None, text, None, None) for n, text in [*enumerate(texts), (3, "one")]
    ]
    counts = count_tokens(
        with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)),
        table_entries=table_entries,
    )
    assert "Exchange" not in get_physical_plan(counts)
    expected = [
        (n, len((t or "").encode()), len(tokenizer.encode(t or "")))
        for n, t, *_ in rows
    ]
    assert_same_rows(counts, expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        broadcast_encoder(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_sample_corpus_counts_match_reference_tokenizer(spark, tokenizer, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    sizes = [
        (doc.doc_id, len(doc.text.encode()), len(tokenizer.encode(doc.text)))
        for doc in docs
    ]
    expected = [(*size, size[2] > 1024) for size in sizes]
    assert_same_rows(queries.document_token_counts(spark, small_dir), expected)
