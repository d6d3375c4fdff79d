"""Per-device event timelines as sorted arrays, numbered rows and sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    floor,
    get,
    lag,
    lit,
    sort_array,
)

from comeback.functions.times import epoch_day
from comeback.operators.keyed import detect_hot_keys, order_sort_keys
from comeback.operators.normalize import (
    filter_activity_events,
    filter_with_device_id,
    filter_with_event_time,
)
from comeback.operators.ordering import add_row_number_by_key
from comeback.schema import DEVICE_KEY, EVENT_KEY, SOURCE_FIELDS

SESSION_GAP_SECONDS = 1_800


def event_timeline(events: DataFrame) -> DataFrame:
    """Return `first_time` and an ascending `event_times` array for each event key.

    Spark sorts a task's rows for each `collect_list` aggregation, so most keys are aggregated once.
    Only hot devices, detected by a separate job up front, are sorted per day in parallel and then
    concatenated. Each array is still subject to Spark's 2 GB limit per value, about 250 million
    timestamps. `add_time_since_first_event` returns the same times as rows, without that limit.
    """
    group_cols = order_sort_keys(EVENT_KEY)
    is_hot_key = detect_hot_keys(events, DEVICE_KEY)
    if is_hot_key is None:
        is_hot_key = lit(False)
    sorted_times = sort_array(collect_list("event_time")).alias("event_times")
    regular_timelines = events.where(~is_hot_key).groupBy(*group_cols).agg(sorted_times)
    hot_daily_times = (
        events.where(is_hot_key)
        .groupBy(*group_cols, epoch_day(col("event_time")))
        .agg(sorted_times)
    )
    # Days do not overlap, so sorting the arrays by their first element sorts all timestamps.
    merged_times = flatten(sort_array(collect_list("event_times"))).alias("event_times")
    timelines = regular_timelines.unionByName(
        hot_daily_times.groupBy(*group_cols).agg(merged_times)
    )
    return timelines.select(
        *EVENT_KEY, get("event_times", 0).alias("first_time"), "event_times"
    )


def build_activity_timeline(events: DataFrame) -> DataFrame:
    """Number each device's activity events as `entry_no`, ordered by time, network and site."""
    order_cols = ["event_time", *SOURCE_FIELDS]
    activity = filter_activity_events(events).select(*DEVICE_KEY, *order_cols)
    return add_row_number_by_key(activity, DEVICE_KEY, order_cols, "entry_no").select(
        *DEVICE_KEY, "entry_no", *order_cols
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each identified device's events into sessions at gaps longer than `gap_seconds`.

    A session boundary cannot fall within a time bucket of that width, so events are pre-aggregated
    into buckets and the window runs over a device's buckets instead of its individual events.
    """
    time_buckets = (
        filter_with_event_time(filter_with_device_id(events))
        .groupBy(*DEVICE_KEY, floor(col("event_time") / gap_seconds))
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("event_count"),
            bool_or("is_install").alias("has_install"),
        )
    )
    device_window = Window.partitionBy(*order_sort_keys(DEVICE_KEY)).orderBy(
        "start_time"
    )
    inactivity_gap = col("start_time") - lag("end_time").over(device_window)
    return (
        time_buckets.withColumn("after_pause", inactivity_gap > gap_seconds)
        .withColumn("session", count_if("after_pause").over(device_window))
        .groupBy(*DEVICE_KEY, "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("event_count").alias("event_count"),
            bool_or("has_install").alias("has_install"),
        )
        .drop("session")
    )
