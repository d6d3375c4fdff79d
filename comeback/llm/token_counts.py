"""Exact token counts in one map-side pass, using a two-tier lookup.

A compact hash table, broadcast to all workers, stores the token counts of frequent pre-tokens.
Misses fall back to a per-worker cache and then to the tokenizer. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from comeback.llm import arrays
from comeback.llm.bpe import ID_BYTES, Encoder, broadcast_encoder
from comeback.llm.frames import WorkerSingleton, select_id_and_text

# Keys store the pre-token itself in 15 bytes plus a length byte, which rules out false positives.
_MAX_KEY_BYTES = 15
_SAMPLING_TASKS = 4

# Keys and token counts of an open-addressing hash table. A count of 0 marks an empty slot.
LengthTable = tuple[np.ndarray, np.ndarray]


def _pack_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Pack pre-tokens into a (2, n) uint64 array with one key per column."""
    data, offsets = arrays.get_column_bytes(pre_tokens)
    data = data.tobytes()
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    high = arrays.load_uint64_prefixes(
        data, starts + 8, np.minimum(lengths, _MAX_KEY_BYTES) - 8
    )
    length_byte = np.minimum(lengths, _MAX_KEY_BYTES + 1).astype(
        np.uint64
    ) << np.uint64(56)
    return np.stack(
        [arrays.load_uint64_prefixes(data, starts, lengths), high | length_byte]
    )


def _home_slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (arrays.mix64(arrays.mix64(keys[0]) + keys[1]) % np.uint64(size)).astype(
        np.int64
    )


def build_length_table(pre_tokens: pa.Array, lengths: np.ndarray) -> LengthTable:
    """Build a linear-probing hash table with a load factor of about 0.5.

    Pre-tokens must be distinct and at most 15 bytes long.
    """
    size = 2 * len(pre_tokens) + 1
    table_keys = np.zeros((2, size), np.uint64)
    table_lengths = np.zeros(size, np.uint8)
    keys = _pack_keys(pre_tokens)
    pending = np.arange(len(pre_tokens))
    slots = _home_slots(keys, size)
    while len(pending):
        _, first_indices = np.unique(slots, return_index=True)
        inserted = first_indices[table_lengths[slots[first_indices]] == 0]
        table_keys[:, slots[inserted]] = keys[:, pending[inserted]]
        table_lengths[slots[inserted]] = lengths[pending[inserted]]
        pending = np.delete(pending, inserted)
        slots = (np.delete(slots, inserted) + 1) % size
    return table_keys, table_lengths


def lookup_token_counts(table: LengthTable, pre_tokens: pa.Array) -> np.ndarray:
    """Return the token count of each pre-token, or 0 if it is not in the table."""
    (table_low, table_high), table_lengths = table
    low, high = keys = _pack_keys(pre_tokens)
    counts = np.zeros(len(pre_tokens), np.int64)
    pending = np.arange(len(pre_tokens))
    slots = _home_slots(keys, len(table_lengths))
    while len(pending):
        lengths = table_lengths[slots]
        hit = (table_low[slots] == low[pending]) & (table_high[slots] == high[pending])
        counts[pending[hit]] = lengths[hit]
        keep_probing = ~hit & (lengths > 0)
        pending = pending[keep_probing]
        slots = (slots[keep_probing] + 1) % len(table_lengths)
    return counts


def _encoded_lengths(encoder: Encoder, pre_tokens: pa.Array) -> np.ndarray:
    return (
        np.fromiter(map(len, encoder.encode_pre_tokens(pre_tokens)), np.int64)
        // ID_BYTES
    )


def _build_frequent_length_table(
    texts: DataFrame,
    encoder: WorkerSingleton[Encoder],
    max_entries: int,
    sample_docs: int,
) -> LengthTable:
    """Build the table of a sample's most frequent pre-tokens by merging per-task top-k counts."""

    def find_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for window in (
            window
            for batch in batches
            for window in arrays.iter_byte_windows(batch["text"])
        ):
            distinct, codes = encoder.get().pre_tokens(window)
            fits_key = pc.binary_length(distinct).to_numpy() <= _MAX_KEY_BYTES
            pre_tokens = distinct.filter(fits_key).to_numpy(zero_copy_only=False)
            frequencies.update(
                dict(
                    zip(
                        pre_tokens,
                        np.bincount(codes.values)[fits_key].tolist(),
                        strict=True,
                    )
                )
            )
            if len(frequencies) > 4 * max_entries:
                frequencies = Counter(dict(frequencies.most_common(max_entries)))
        top_counts = dict(frequencies.most_common(max_entries))
        pre_tokens = pa.array(top_counts, pa.binary())
        counts = pa.array(top_counts.values(), pa.int64())
        columns = [pre_tokens, counts, _encoded_lengths(encoder.get(), pre_tokens)]
        yield pa.record_batch(columns, ["pre_token", "n", "length"])

    most_frequent = (
        texts.select("text")
        .sample(min(1.0, sample_docs / max(texts.count(), 1)), seed=0)
        .repartition(_SAMPLING_TASKS)
        .mapInArrow(find_top_pre_tokens, "pre_token binary, n long, length long")
        .toArrow()
        .group_by(["pre_token", "length"], use_threads=False)
        .aggregate([("n", "sum")])
        .sort_by([("n_sum", "descending")])[:max_entries]
    )
    return build_length_table(
        most_frequent["pre_token"].combine_chunks(), most_frequent["length"].to_numpy()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    table_entries: int = 1 << 17,
    sample_docs: int = 8_000,
) -> DataFrame:
    """Return `doc_id` and the full text's `n_bytes` (UTF-8) and `n_tokens` for each row of `docs`.

    No BOS or EOS token is added, and a special token's string counts as one token. The lookup table
    holds up to `table_entries` pre-tokens, at 34 bytes each, sampled from about `sample_docs`
    documents. These two settings only affect performance: counts are always exact.

    Null and empty texts have a count of 0. Rows are not deduplicated, other columns are ignored,
    and empty input returns an empty result.
    """
    texts = select_id_and_text(docs)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_length_table(texts, encoder, table_entries, sample_docs)
    )

    @arrow_udf("long")
    def count_tokens_udf(batch: pa.Array) -> pa.Array:
        counts = np.zeros(len(batch), np.int64)
        for window in arrays.iter_byte_windows(batch):
            distinct, codes = encoder.get().pre_tokens(window)
            lengths = lookup_token_counts(broadcast_table.value, distinct)
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = _encoded_lengths(encoder.get(), distinct.take(misses))
            counts[window.rows] += arrays.Ragged(
                lengths[codes.values], codes.offsets
            ).sums()
        return pa.array(counts)

    n_bytes = octet_length("text").cast("long")
    return texts.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")
    )
