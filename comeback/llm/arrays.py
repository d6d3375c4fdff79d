"""NumPy views of Arrow batches for vectorized text processing in bounded memory."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20

# Matches a space followed by a byte that cannot start a whitespace character. Splitting just before
# that space is safe, because no word or pre-token spans that position.
_WORD_START = re.compile(rb" (?=[!-~\xc3-\xe0\xe4-\xf4])")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array in a flat buffer: list `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each list, with 0 for empty lists."""
        non_empty = self.lengths() > 0
        sums = np.zeros(len(non_empty), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))


class ByteWindow(NamedTuple):
    """The UTF-8 bytes of the consecutive texts in `rows`, or of one chunk of a long text."""

    rows: slice
    data: bytes
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_column_bytes(column: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of a string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def iter_row_ranges(offsets: np.ndarray, size: int = WINDOW_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `size` bytes. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int = WINDOW_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `size` bytes of `column`."""
    for batch in batches:
        for rows in iter_row_ranges(get_column_bytes(batch[column]).offsets, size):
            yield batch[rows]


def iter_byte_windows(
    texts: pa.Array, size: int = WINDOW_BYTES
) -> Iterator[ByteWindow]:
    """Yield the bytes of `texts` in windows of about `size` bytes.

    Only texts longer than `size` are split, at word boundaries that depend on that text alone.
    """
    data, offsets = get_column_bytes(texts)
    for rows in iter_row_ranges(offsets, size):
        start = int(offsets[rows.start])
        end = int(offsets[rows.stop])
        while boundary := _WORD_START.search(data, start + size, end):
            length = boundary.start() - start
            yield ByteWindow(
                rows, data[start : start + length].tobytes(), np.array([0, length])
            )
            start += length
        window_offsets = np.maximum(offsets[rows.start : rows.stop + 1] - start, 0)
        yield ByteWindow(rows, data[start:end].tobytes(), window_offsets)


def decode_code_points(window: ByteWindow) -> Ragged:
    """Return the Unicode code points of each text, padded with a space at both ends."""
    bounds = pairwise(window.offsets.tolist())
    texts = [f" {window.data[start:end].decode()} " for start, end in bounds]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged(code_points, lengths_to_offsets([len(text) for text in texts]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def load_uint64_prefixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span of `data` as a little-endian integer."""
    unaligned_view = np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=(1,))
    return unaligned_view[starts] & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]


def hash_words(window: ByteWindow) -> Ragged:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    data = np.frombuffer(window.data, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.concatenate([[False], in_word]) & np.concatenate(
        [in_word, [False]]
    )
    continues_word[window.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # A word's hash is the sum of its 8-byte block hashes, each salted with the remaining length.
    num_blocks = (ends - starts + 7) >> 3
    block_offsets = lengths_to_offsets(num_blocks)
    positions = np.repeat(starts - 8 * block_offsets[:-1], num_blocks) + 8 * np.arange(
        block_offsets[-1]
    )
    remaining = np.repeat(ends, num_blocks) - positions
    salted = (
        mix64(load_uint64_prefixes(window.data, positions, remaining))
        + remaining.view(np.uint64) * _GOLDEN_RATIO
    )
    hashes = Ragged(mix64(salted), block_offsets).sums(np.uint64)
    return Ragged(hashes, np.searchsorted(starts, window.offsets))


def hash_shingles(words: Ragged, shingle_size: int) -> Ragged:
    """Hash each shingle of `shingle_size` words. A shorter, non-blank text yields one shingle."""
    lengths = words.lengths()
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(len(words.values))
    hashes = words.values.copy()
    for step in range(1, shingle_size):
        hashes *= _GOLDEN_RATIO
        hashes[:-step] += words.values[step:] * (remaining[:-step] > step)
    is_shingle_start = remaining >= shingle_size
    is_shingle_start[words.offsets[:-1][lengths > 0]] = True
    return Ragged(mix64(hashes), words.offsets).where(is_shingle_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Yield batches with slices that each cover a complete group of the integer column `key`.

    The input batches must be sorted by `key`.
    """
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        previous_key = pending[-1][key][-1].as_py() if pending else keys[0]
        group_starts = np.flatnonzero(
            keys != np.concatenate([[previous_key], keys[:-1]])
        ).tolist()
        if group_starts:
            yield pa.concat_batches([*pending, batch[: group_starts[0]]]), [slice(None)]
            yield batch, [slice(*bounds) for bounds in pairwise(group_starts)]
            pending, batch = [], batch[group_starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending), [slice(None)]
