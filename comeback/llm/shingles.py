"""Task-local shingle set operations: MinHash sketching, candidate filtering and exact Jaccard."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from hashlib import blake2b
from math import floor, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from comeback.llm import arrays

# Number of MinHash values per signature, each truncated to one byte.
SIGNATURE_BYTES = 128

# A pair at the threshold is filtered out only if its signature match count falls this many
# standard deviations below the expected count.
_SCREEN_DEVIATIONS = 4.5
_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, shingle_size: int) -> arrays.Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
    hash_chunks = []
    word_counts = np.zeros(len(texts), np.int64)
    for window in arrays.iter_byte_windows(pc.ascii_lower(texts)):
        word_hashes = arrays.hash_words(window)
        hash_chunks.append(word_hashes.values)
        word_counts[window.rows] += word_hashes.lengths()
    shingles = arrays.hash_shingles(
        arrays.Ragged(
            np.concatenate(hash_chunks), arrays.lengths_to_offsets(word_counts)
        ),
        shingle_size,
    )
    for hashes in shingles.lists():
        hashes.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths() > 0]] = True
    return shingles.where(is_first_occurrence)


def _compute_minhashes(sets: arrays.Ragged, num_hashes: int, dtype: type) -> np.ndarray:
    """Compute each set's MinHash under `num_hashes` fixed permutations. Empty sets get 0."""
    non_empty = sets.lengths() > 0
    values = sets.values.astype(dtype)
    starts = sets.offsets[:-1][non_empty]
    minima = np.zeros((len(non_empty), num_hashes), dtype)
    permuted = np.empty_like(values)
    multipliers = (
        arrays.mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(dtype) | 1
    )
    for i, multiplier in enumerate(multipliers):
        minima[non_empty, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, permuted), starts
        )
    return arrays.mix64(minima.astype(np.uint64))


def sketches(sets: arrays.Ragged, roots: int) -> dict[str, pa.Array]:
    """Return each set's size, 128-bit digest, signature and `roots` extra 64-bit MinHash values."""
    signatures = _compute_minhashes(sets, SIGNATURE_BYTES, np.uint32).astype(np.uint8)
    return {
        "n_shingles": pa.array(sets.lengths()),
        "digest": pa.array(
            [blake2b(hashes, digest_size=16).digest() for hashes in sets.lists()]
        ),
        "signature": pa.array([signature.tobytes() for signature in signatures]),
        "roots": pa.array(
            list(_compute_minhashes(sets, roots, np.uint64).view(np.int64))
        ),
    }


def may_be_similar(
    signatures: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of candidate pairs that may meet the threshold, based on size and signature."""
    stddev = sqrt(SIGNATURE_BYTES * threshold * (1 - threshold))
    min_matches = floor(SIGNATURE_BYTES * threshold - _SCREEN_DEVIATIONS * stddev)
    is_candidate = sizes[:, None] + 1 > threshold * sizes
    columns = np.ascontiguousarray(signatures.T)
    step = max(1, _MATRIX_CELLS // signatures.size)
    for start in range(0, len(sizes), step):
        matches = columns[:, start : start + step, None] == columns[:, None, start:]
        is_candidate[start : start + step, start:] &= (
            matches.view(np.uint8).sum(0, np.uint8) >= min_matches
        )
    return is_candidate & is_candidate.T


def are_similar(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity meets the threshold."""
    sizes = np.array([len(hashes) for hashes in sets])
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared, dtype=np.int32) - 1)[codes[is_shared[codes]]]

    # Intersection sizes are the incidence matrix times its transpose, computed in column blocks.
    overlap = np.zeros((len(sets), len(sets)))
    step = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, num_shared := int(is_shared.sum()), step):
        in_block = (start <= columns) & (columns < start + step)
        incidence = np.zeros((len(sets), min(step, num_shared - start)), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlap += incidence @ incidence.T
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    overlap *= numerator + denominator
    overlap -= numerator * sizes
    return overlap >= numerator * sizes[:, None]


def iter_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each connected component of two or more nodes in a symmetric adjacency matrix."""
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while unvisited.any():
        frontiers = [np.array([unvisited.argmax()])]
        while len(frontiers[-1]):
            unvisited[frontiers[-1]] = False
            frontiers.append(
                np.flatnonzero(adjacency[frontiers[-1]].any(axis=0) & unvisited)
            )
        yield np.concatenate(frontiers)
