"""Row numbers, leads, as-of joins and quantiles for groups that may not fit in one task.

A plain window sends a whole group to one task. These functions split groups into buckets of
bounded size, then combine the results using a few summary rows per bucket.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    from_json,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
)

from comeback.functions.times import epoch_day
from comeback.operators.keyed import detect_hot_keys, join_on_keys, order_sort_keys
from comeback.workspace import checkpoint

# `monotonically_increasing_id` stores the partition ID above this many bits of row position.
_POSITION_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows consecutively from 1, ascending by `order_by` with nulls first.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus the
    sizes of the preceding partitions. The partitions are checkpointed because Spark resamples the
    range boundaries in every job.
    """
    sorted_df = checkpoint(
        # Using the input partition ID as the last range key also splits long runs of ties.
        df.withColumn("_place", spark_partition_id())
        .repartitionByRange(*order_by, "_place")
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = from_json(lit(str(list(offsets))), "array<long>")[partition_id]
    return sorted_df.withColumn(output_col, offset + position).drop("_place")


def add_row_number_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's rows consecutively from 1, ascending by `order_by` with nulls first."""
    key_window = Window.partitionBy(*order_sort_keys(keys)).orderBy(*order_by)
    row_number = F.row_number().over(key_window).cast("long")
    is_hot_key = detect_hot_keys(df, keys)
    if is_hot_key is None:
        return df.withColumn(output_col, row_number)
    hot_rows = add_global_row_number(
        df.where(is_hot_key), [*keys, *order_by], output_col
    )
    # Safe to broadcast: one row per hot key, so at most `MAX_HOT_KEYS` rows.
    offsets = broadcast(
        hot_rows.groupBy(*keys).agg((F.min(output_col) - 1).alias("_offset"))
    )
    hot_rows = join_on_keys(hot_rows, offsets, keys).withColumn(
        output_col, col(output_col) - col("_offset")
    )
    return (
        df.where(~is_hot_key)
        .withColumn(output_col, row_number)
        .unionByName(hot_rows.drop("_offset"))
    )


def with_next_row(
    df: DataFrame, keys: Sequence[str], time_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `next`, a struct of `time_col` and `extra_cols` from the key's following row.

    A key must have at most one row per second. The lead is computed within each day first, so only
    the first and last rows of each day are then shuffled to a single task per key.
    """
    next_row = lead(struct(time_col, *extra_cols))
    day = epoch_day(col(time_col))
    day_window = Window.partitionBy(*order_sort_keys(keys), "_day").orderBy(time_col)
    is_interior = (
        lag(time_col).over(day_window).isNotNull()
        & lead(time_col).over(day_window).isNotNull()
    )
    return (
        df.withColumn("_day", day)
        .withColumns({"next": next_row.over(day_window), "_inner": is_interior})
        .withColumn("_day", when(col("_inner"), day))
        .withColumn("next", coalesce("next", next_row.over(day_window)))
        .drop("_day", "_inner")
    )


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add to each `left` row the earliest strictly later `time_col` in `right` for the same key.

    `right` may be arbitrarily dense, since a day has at most 86,400 distinct seconds and only the
    earliest is used across days. `left` should have few rows per key and day.
    """
    day = epoch_day(col(time_col)).alias("day")
    payload = struct(*(column for column in left.columns if column not in keys))
    daily_buckets = (
        left.select(*keys, day, payload.alias("mark"))
        .unionByName(right.select(*keys, day, time_col), allowMissingColumns=True)
        .groupBy(*order_sort_keys(keys), "day")
        .agg(collect_list("mark").alias("marks"), collect_set(time_col).alias("times"))
    )

    def find_same_day_match(left_row: Column) -> Column:
        later_times = F.filter(
            "times", lambda right_time: right_time > left_row[time_col]
        )
        return struct(left_row.alias("mark"), array_min(later_times).alias("own_day"))

    descending_window = Window.partitionBy(*order_sort_keys(keys)).orderBy(desc("day"))
    later_days_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_buckets.withColumn("marks", transform("marks", find_same_day_match))
        .withColumn(time_col, array_min("times"))
        .withColumn("later_day", F.min(time_col).over(later_days_window))
        .select(*keys, "later_day", inline("marks"))
        .select(*keys, "mark.*", coalesce("own_day", "later_day").alias(output_col))
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    duration_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each key's `count` n and its duration at rank `ceil(q * n)` for each quantile q.

    Durations, in seconds, are counted by value, ranked within one-day buckets, and offset by the
    cumulative count of the preceding buckets.
    """
    value_counts = (
        df.groupBy(*keys, duration_col)
        .count()
        .withColumn("day", epoch_day(col(duration_col)))
    )
    key_window = Window.partitionBy(*keys)
    day_offsets = (
        value_counts.groupBy(*keys, "day")
        .agg(F.sum("count").alias("size"))
        .select(
            *keys,
            "day",
            (F.sum("size").over(key_window.orderBy("day")) - col("size")).alias(
                "before"
            ),
            F.sum("size").over(key_window).alias("total"),
        )
    )
    day_window = Window.partitionBy(*keys, "day").orderBy(duration_col)
    ranked = value_counts.withColumn("within", F.sum("count").over(day_window))
    cumulative_count = col("before") + col("within")

    def get_quantile_value(quantile: Fraction) -> Column:
        reaches_quantile = (
            cumulative_count * quantile.denominator >= col("total") * quantile.numerator
        )
        return F.min(when(reaches_quantile, col(duration_col)))

    return (
        join_on_keys(ranked, day_offsets, [*keys, "day"])
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *(
                get_quantile_value(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )
