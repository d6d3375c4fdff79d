"""Skew-resistant joins, aggregation and deduplication by key.

Null keys are treated as ordinary values: all of an app's events without an identifier count as one
device, and organic (null) sources match each other.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 10_000
# Any key outside the top 1,000 holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 4
_ROUTE_COLUMN = "_route"


def order_sort_keys(keys: Sequence[str]) -> list[str]:
    """Put the route and device keys first to speed up sort-based windows, joins and aggregates.

    Spark resolves a comparison from the first key's eight-byte prefix when it can. Device IDs
    differ in that prefix, whereas most rows share an app.
    """
    return sorted(keys, key=lambda key: key not in (_ROUTE_COLUMN, "device_id"))


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Keep each key's maximum row by `order_by` (minimum with `agg_func=F.min`); nulls sort lowest.

    Uses an aggregate instead of a ranking window, so each task shuffles at most one row per key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    deduplicated = rows.groupBy(*order_sort_keys(keys)).agg(
        agg_func(struct(*order_by, *other_cols)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in rows.columns)
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of the join keys."""
    right_key_names = {key: f"_right_{key}" for key in order_sort_keys(keys)}
    conditions = [
        col(key).eqNullSafe(col(name)) for key, name in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), conditions, how).drop(
        *right_key_names.values()
    )


def in_sample() -> Column:
    """Return a predicate that samples rows for hot key detection."""
    return rand(seed=0) < _SAMPLE_FRACTION


def detect_hot_keys_from_counts(
    sample_counts: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Like `detect_hot_keys`, but take one row per key with the `count` of its `in_sample` rows."""
    key_hash = xxhash64(*keys)
    return _build_hot_key_predicate(
        sample_counts.withColumn("fingerprint", key_hash), key_hash
    )


def _build_hot_key_predicate(
    sample_counts: DataFrame, key_hash: Column
) -> Column | None:
    hot_keys = (
        sample_counts.select("fingerprint", "count")
        .where(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on `keys` matching the hot keys in `rows`, or None if there are none.

    Triggers one Spark job over the key columns. The estimate only affects how rows are
    partitioned, so an inaccurate one can hurt performance but not correctness.
    """
    key_hash = xxhash64(*keys)
    sample = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    return _build_hot_key_predicate(
        sample.groupBy(key_hash.alias("fingerprint")).count(), key_hash
    )


def with_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named per-key aggregates to every row, like a window but resistant to skew.

    Hot keys bypass the window to avoid shuffling their rows. Their aggregates, one row per key and
    at most `MAX_HOT_KEYS` rows, are added with a broadcast join.
    """
    key_window = Window.partitionBy(*order_sort_keys(keys))
    window_aggs = {
        name: aggregate.over(key_window) for name, aggregate in aggregates.items()
    }
    is_hot_key = detect_hot_keys(rows, keys)
    if is_hot_key is None:
        return rows.withColumns(window_aggs)
    regular_rows = rows.where(~is_hot_key)
    hot_rows = rows.where(is_hot_key)
    hot_aggs = hot_rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return regular_rows.withColumns(window_aggs).unionByName(
        join_on_keys(hot_rows, broadcast(hot_aggs), keys)
    )


def hashable_columns(rows: DataFrame) -> list[str]:
    """Return the quoted names of the columns that Spark can hash."""
    names = (
        name for name, dtype in rows.dtypes if not re.search(r"\b(map<|variant)", dtype)
    )
    return [f"`{name.replace('`', '``')}`" for name in names]


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join of possibly skewed `rows` to a `lookup` with few rows per key.

    Rows with hot keys are salted across all partitions, and only those keys' lookup rows are
    replicated. Adaptive query execution alone is not enough: above 2,000 partitions Spark
    averages the shuffle block sizes it would use to detect the skew.
    """
    return join_salted(rows, lookup, keys, detect_hot_keys(rows, keys), how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Like `join_lookup`, but skip the detection job by taking a predicate on any of `keys`."""
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"Both sides must have the same types for {', '.join(keys)} to hash alike"
        )
    if is_hot_key is None:
        return join_on_keys(rows, lookup, keys, how)
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Hashing the partition ID also spreads exact duplicates, and salts are stable on task retry.
    salt = pmod(F.hash(spark_partition_id(), *hashable_columns(rows)), lit(num_salts))
    all_salts = sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    # XOR with the key hash keeps salts distinct and gives the join a fast leading sort key.
    salted_key = F.hash(*keys).bitwiseXOR(col(_ROUTE_COLUMN))
    salted = rows.withColumn(
        _ROUTE_COLUMN, when(is_hot_key, salt).otherwise(0)
    ).withColumn(_ROUTE_COLUMN, salted_key)
    replicated = lookup.withColumn(_ROUTE_COLUMN, explode(all_salts)).withColumn(
        _ROUTE_COLUMN, salted_key
    )
    return join_on_keys(salted, replicated, [_ROUTE_COLUMN, *keys], how).drop(
        _ROUTE_COLUMN
    )
