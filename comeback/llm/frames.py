"""Column expressions, joins and materialization helpers shared by the operators."""

from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from comeback.operators.keyed import join_lookup, join_on_keys
from comeback.workspace import checkpoint, new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES_KEY = "spark.comeback.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48

T = TypeVar("T")


def sanitize_text(col_name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid collisions with an operator's internal columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text())


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def materialize_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch directory so later reads can be pruned."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of `rows` as a hash table. This triggers one Spark job."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return rows.select(row_bytes.alias("size")).agg(F.sum("size")).first()[0] or 0


def join_with_auto_broadcast(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a materialized `lookup` with few rows per key, using null-safe equality.

    The lookup is broadcast if its size is within the limit configured by `MAX_BROADCAST_BYTES_KEY`.
    Otherwise both sides are shuffled and skewed keys are salted.
    """
    max_bytes = int(
        rows.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    if (
        estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) <= max_bytes:
        return join_on_keys(rows, broadcast(lookup), join_keys, how)
    return join_lookup(rows, lookup, join_keys, how)


def anti_join(
    docs: DataFrame, excluded_keys: DataFrame, **key_exprs: Column
) -> DataFrame:
    """Anti-join `docs` to `excluded_keys` on the named `key_exprs`, preserving all columns."""
    keyed_docs = docs.select(
        struct("*").alias("row"), *(key_exprs[name].alias(name) for name in key_exprs)
    )
    return join_with_auto_broadcast(
        keyed_docs, excluded_keys, list(key_exprs), "left_anti"
    ).select("row.*")


def find_duplicate_ids(rows: DataFrame) -> DataFrame:
    """Return each `doc_id` that occurs more than once in `rows`, including null."""
    return rows.groupBy("doc_id").count().where("count > 1").select("doc_id")


def treat_repeats(
    rows: DataFrame, treat: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `treat` to the rows with a duplicate `doc_id` and pass the rest through unchanged.

    In the common case where all IDs are unique, this costs one aggregation over the ID column.
    """
    duplicate_ids = find_duplicate_ids(rows)
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = checkpoint(duplicate_ids)
    unique_rows, duplicate_rows = (
        join_with_auto_broadcast(rows, duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(treat(duplicate_rows))


class WorkerSingleton(Generic[T]):
    """An object built lazily from broadcast data once per Python worker and cached across tasks.

    Its lifetime is tied to the broadcast, which Spark evicts when a worker moves to another job.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *factory_args):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": factory_args})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]
