"""Test best-fit packing against a linear search and check that all tokens round-trip."""

import random
from collections import defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import queries
from comeback.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def expected_pieces(tokenizer, doc_id, text, capacity):
    token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    end_offsets = sorted(range(len(token_ids), 0, -capacity))
    for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
        yield doc_id, piece_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def group_pieces_by_sequence(pieces, capacity):
    """Group pieces by sequence ID, asserting that they are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(database=None, deadline=None)
@given(st.data(), st.integers(1, 40))
def test_packer_selects_best_fit_sequence(data, capacity):
    packer, free_space = BestFitPacker(capacity), {}
    for length in data.draw(st.lists(st.integers(1, capacity))):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        sequence_id, offset = packer.place(length)
        assert (
            free_space.get(sequence_id, capacity) == best_fit_space == capacity - offset
        )
        free_space[sequence_id] = best_fit_space - length


def test_rejects_piece_larger_than_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        BestFitPacker(8).place(9)


def test_packs_each_token_once_for_edge_case_and_duplicate_documents(spark, tokenizer):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 170_000),
        *(" a" * n for n in (62, 63, 64, 127, 128)),
    ]
    rows = [
        (n or None, text, None, None)
        for n, text in [*enumerate(texts), *[(3, "one")] * 3]
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    packed_df = pack_documents(docs_df, capacity=64, end_id=2, documents_per_shard=7)
    pieces = packed_df.collect()
    expected = [
        piece for row in rows for piece in expected_pieces(tokenizer, *row[:2], 64)
    ]
    assert_same_rows([(*piece[:4], bytes(piece.ids)) for piece in pieces], expected)
    expected_sequences = {
        sequence_id: b"".join(p.ids for p in group)
        for sequence_id, group in group_pieces_by_sequence(pieces, 64).items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected_sequences
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, []), 64, 2).collect() == []


def test_packs_sample_corpus_within_one_percent_of_optimal(
    spark, tokenizer, medium_dir
):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    docs = queries.read_table(spark, medium_dir, "documents").collect()
    expected = (
        piece for doc in docs for piece in expected_pieces(tokenizer, *doc[:2], 1024)
    )
    assert_same_rows(
        [piece[:5] for piece in pieces], [(*p[:4], crc32(p[4])) for p in expected]
    )
    min_sequences = ceil(sum(piece.length for piece in pieces) / 1024)
    assert len(group_pieces_by_sequence(pieces, 1024)) <= 1.01 * min_sequences
