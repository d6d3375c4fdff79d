"""Test the array helpers against pure Python reference implementations."""

from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import arrays
from comeback.llm.shingles import shingle_sets
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.text("aAb é\n\t\N{NO-BREAK SPACE}🙂", max_size=60), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 40))
def test_windows_cover_each_byte_once_without_splitting_words(texts, window_size):
    chunks_by_row = [[] for _ in texts]
    for window in arrays.iter_byte_windows(
        pa.array(["skipped", *texts])[1:], window_size
    ):
        for chunks, (start, end) in zip(
            chunks_by_row[window.rows], pairwise(window.offsets), strict=True
        ):
            chunks.append(window.data[start:end].decode())
    assert ["".join(chunks) for chunks in chunks_by_row] == texts
    assert [split_words(" ".join(chunks)) for chunks in chunks_by_row] == list(
        map(split_words, texts)
    )


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    def extract_shingles(text):
        words = split_words(text.replace("A", "a"))
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
        } - {()}

    hashed_sets = [
        set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), width).lists()
    ]
    exact_sets = list(map(extract_shingles, texts))
    for actual, expected in zip(hashed_sets, exact_sets, strict=True):
        assert [len(actual & other) for other in hashed_sets] == [
            len(expected & other) for other in exact_sets
        ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 7))
def test_rebatching_keeps_groups_intact_for_any_batch_size(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    actual = [
        batch["key"][group].to_pylist()
        for batch, groups in arrays.rebatch_by_group(batches, "key")
        for group in groups
    ]
    assert actual == [list(group_keys) for _, group_keys in groupby(keys)]
