"""Event recurrence: whether a kind of event repeats on a device after its first occurrence.

An event kind is one combination of app, network, device, event name, type and annotation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count

from comeback.functions.bands import band
from comeback.functions.text import join_fields
from comeback.operators.keyed import order_sort_keys, with_aggregates
from comeback.operators.ordering import add_global_row_number
from comeback.operators.spans import build_daily_spans, span_bitmask
from comeback.schema import EVENT_KEY
from comeback.workspace import checkpoint


def kind_spans(events: DataFrame, kind: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Build daily spans per event kind."""
    return build_daily_spans(events, kind, seen=col("event_time"))


def compute_recurrence_masks(
    spans: DataFrame, kind: Sequence[str] = EVENT_KEY, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Return each event kind's `first_time` and the `mask` of later bands in which it recurred.

    If `spans` is already partitioned and sorted by columns derived from `kind`, pass them as
    `sorted_by` to avoid another shuffle.
    """
    kind_window = Window.partitionBy(*sorted_by, *order_sort_keys(kind))
    return (
        spans.withColumn("first_time", F.min("first_seen").over(kind_window))
        .groupBy(*sorted_by, *kind, "first_time")
        .agg(bit_or(span_bitmask("first_time")).alias("mask"))
        .drop(*sorted_by)
    )


def event_recurrence(events: DataFrame) -> DataFrame:
    """Return each event kind's mask, which is 0 if it never recurred or has no event time."""
    return compute_recurrence_masks(kind_spans(events)).drop("first_time")


def compute_range_partitioned_recurrence(events: DataFrame, kind: Column) -> DataFrame:
    """Compute `event_recurrence` keyed and range-partitioned by the single column `kind`.

    The shuffle that co-locates each kind's spans then also serves to sort the result.
    """
    keyed_events = events.select(kind, "event_time")
    keys = keyed_events.columns[:1]
    return compute_recurrence_masks(
        kind_spans(keyed_events, keys).repartitionByRange(*keys), keys
    ).drop("first_time")


def get_first_event_times(events: DataFrame) -> DataFrame:
    """Return each event kind's `first_time`, or null if none of its events has an event time."""
    return events.groupBy(*EVENT_KEY).agg(F.min("event_time").alias("first_time"))


def add_time_since_first_event(events: DataFrame) -> DataFrame:
    """Return each event with its kind's `first_time` and the `age_seconds` and `band` since then."""
    keyed_events = events.select(*EVENT_KEY, "event_time")
    age = col("event_time") - col("first_time")
    with_first_time = with_aggregates(
        keyed_events, EVENT_KEY, first_time=F.min("event_time")
    )
    return with_first_time.withColumns({"age_seconds": age, "band": band(age)})


def to_numbered_lines(recurrence: DataFrame) -> DataFrame:
    """Format recurrence rows as unescaped `line_text`, with `line_no` in byte order of the key."""
    key = join_fields(*map(col, EVENT_KEY)).alias("key")
    # Checkpoint first: sorting reads its input twice, and masks cost more to compute than to store.
    numbered = add_global_row_number(
        checkpoint(recurrence.select(key, "mask")), ["key", "mask"], "line_no"
    )
    return numbered.select(
        "line_no", join_fields(col("key"), col("mask")).alias("line_text")
    )


def compute_mask_distribution(recurrence: DataFrame) -> DataFrame:
    """Compute the count and share of event kinds with each mask, per app and event name."""
    total = F.sum("group_count").over(Window.partitionBy("app_id", "event_name"))
    return (
        recurrence.groupBy("app_id", "event_name", "mask")
        .agg(count("*").alias("group_count"))
        .withColumn("group_share", col("group_count") / total)
    )
