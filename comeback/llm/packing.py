"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Spark partitions the pieces into shards and sorts
each by descending length; a task then streams through them and assigns each piece to the open
sequence with the tightest fit. Shards are large enough that packing them independently wastes
negligible space.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)

from comeback.llm import arrays
from comeback.llm.bpe import ID_BYTES, broadcast_encoder
from comeback.llm.frames import select_id_and_text, find_duplicate_ids

DOCUMENTS_PER_SHARD = 25_000

_PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids binary"
_POSITION_COLUMNS = ("sequence_id", "offset")


class ShardPlan(NamedTuple):
    """The number of shards, and whether `doc_id` is unique and so partitions pieces without skew."""

    number: int
    ids_differ: bool


class BestFitPacker:
    """Best-fit bin packer for one shard, with logarithmic-time lookup by remaining capacity.

    Leaf `r` of the segment tree stores `r` if an open sequence has exactly that much capacity left,
    and 0 otherwise. Each internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        tree = self._tree
        node = self._first_leaf + remaining
        value = remaining if self._with_room[remaining] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return `(sequence index, offset)`."""
        if not length or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._tree[1] >= length:
            remaining = self._tightest_room(length)
            sequence_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self._capacity - remaining


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of at most `capacity` tokens.

    Each output row has `doc_id`, a zero-based `piece` index, the `start` offset in the document,
    `length` and `ids` encoded as little-endian 32-bit integers. Only a document's first piece may
    be shorter than `capacity`.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    end_token_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text"):
            pieces = []
            for row_index, token_ids in enumerate(encoder.get().encode(batch["text"])):
                token_ids += end_token_bytes
                start, n_tokens = 0, len(token_ids) // ID_BYTES
                first_length = (n_tokens - 1) % capacity + 1
                for piece_index, stop in enumerate(
                    range(first_length, n_tokens + 1, capacity)
                ):
                    token_slice = token_ids[ID_BYTES * start : ID_BYTES * stop]
                    pieces.append(
                        (row_index, piece_index, start, stop - start, token_slice)
                    )
                    start = stop
            row_indices, piece_indices, starts, lengths, token_slices = zip(
                *pieces, strict=True
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "ids": pa.array(token_slices, pa.binary()),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_batches, _PIECE_FIELDS)


def plan_shards(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> ShardPlan:
    return ShardPlan(
        max(1, ceil(docs.count() / documents_per_shard)),
        find_duplicate_ids(docs).isEmpty(),
    )


def best_fit_decreasing(
    pieces: DataFrame, capacity: int, shard_plan: ShardPlan
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    `pieces` must have `doc_id`, `piece` and `length`. Other columns pass through, except that any
    existing `sequence_id` or `offset` is replaced. Ties on length are broken by `doc_id` and
    `piece`, so the result is independent of input partitioning as long as IDs are unique.

    With duplicate IDs, as after source mixing, pieces are also partitioned and sorted by their
    input partition ID. This salt spreads a hot key across shards and keeps shuffled copies from
    being regrouped into one sequence. Task retries produce the same assignments.
    """
    # Reuse an output column name for the salt so it cannot collide with a passthrough column.
    salt_col = _POSITION_COLUMNS[0]
    base_shard = pmod(F.hash("doc_id", "piece"), lit(shard_plan.number))
    sharded = (
        pieces.drop(*_POSITION_COLUMNS)
        .withColumn(salt_col, lit(0) if shard_plan.ids_differ else spark_partition_id())
        .repartitionById(shard_plan.number, base_shard + col(salt_col))
        .sortWithinPartitions(desc("length"), salt_col, "doc_id", "piece")
        .drop(salt_col)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        packer = BestFitPacker(capacity)
        for batch in filter(len, batches):
            local_ids, offsets = zip(*map(packer.place, batch["length"].to_pylist()))
            sequence_ids = [
                shard_id + shard_plan.number * local_id for local_id in local_ids
            ]
            yield batch.append_column("sequence_id", sequence_ids).append_column(
                "offset", offsets
            )

    output_template = sharded.withColumns(
        dict.fromkeys(_POSITION_COLUMNS, lit(None).cast("long"))
    )
    return sharded.mapInArrow(pack_partition, output_template.schema)


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Pack the output of `tokenize_and_split` into sequences of at most `capacity` tokens.

    Long texts are never truncated. A null or empty text yields only the end token. Duplicate rows
    and rows with a null `doc_id` are each packed as separate documents. Other columns are ignored,
    and empty input produces an empty result.
    """
    pieces = tokenize_and_split(docs, capacity, end_id, tokenizer_path)
    return best_fit_decreasing(pieces, capacity, plan_shards(docs, documents_per_shard))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, plus `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
