"""Exact device counts per app, and deterministic device sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    when,
    xxhash64,
)

from comeback.functions.devices import device_id, is_real_identifier
from comeback.functions.times import utc_date
from comeback.operators.keyed import order_sort_keys
from comeback.operators.normalize import filter_with_device_id, filter_with_event_time
from comeback.schema import DEVICE_KEY, DEVICE_SOURCE_KEY
from comeback.workspace import checkpoint

WEEK_DAYS = 7


def count_active_devices(events: DataFrame) -> DataFrame:
    """Count daily active, trailing-week active and new devices per app and event date.

    Each visit contributes to the weekly counts until the device's next visit, for a week at most.
    This counts each device once per window without a distinct count over every window.
    """
    visit_window = Window.partitionBy(*order_sort_keys(DEVICE_KEY)).orderBy("visit")
    days_to_next_visit = datediff(lead("visit").over(visit_window), "visit")
    visits = (
        filter_with_event_time(filter_with_device_id(events))
        .select(*DEVICE_KEY, utc_date(col("event_time")).alias("visit"))
        .distinct()
        .withColumns(
            {
                "is_new": lag("visit").over(visit_window).isNull(),
                "stands_for": least(days_to_next_visit, lit(WEEK_DAYS)),
            }
        )
        .groupBy("app_id", "visit", "stands_for")
        .agg(count("*").alias("devices"), count_if("is_new").alias("new"))
    )
    is_visit_day = col("offset") == 0
    return (
        visits.withColumn("offset", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy("app_id", date_add("visit", "offset").alias("event_day"))
        .agg(
            F.sum(when(is_visit_day, col("devices"))).alias("daily_devices"),
            F.sum("devices").alias("weekly_devices"),
            F.sum(when(is_visit_day, col("new"))).alias("new_devices"),
        )
        .where(col("daily_devices").isNotNull())
    )


def top_devices_by_event_count(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` devices by event count, to spot placeholder IDs and test handsets."""
    rank_order = [desc("event_count"), *DEVICE_KEY]
    return (
        events.groupBy(*DEVICE_SOURCE_KEY)
        .agg(
            count("*").alias("event_count"),
            count_if("is_install").alias("install_rows"),
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("install_rows").alias("install_rows"),
            count("*").alias("source_count"),
        )
        .orderBy(*rank_order)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*rank_order)).alias("device_rank"),
            *DEVICE_KEY,
            "event_count",
            (col("event_count") / events.agg(count("*")).scalar()).alias("event_share"),
            "install_rows",
            "source_count",
        )
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Compute the exact overlap and Jaccard index for each pair of apps sharing a real device.

    To avoid a self-join on devices, they are first counted by their sorted list of apps. Each list
    is then split into (app, remaining apps) pairs, and identical pairs are aggregated again before
    being exploded. List length is bounded by the number of apps, and each list only produces app
    pairs that are in the result, once for all the devices that share it.
    """
    app_set_counts = checkpoint(
        events.where(col("app_id").isNotNull())
        .select(*DEVICE_KEY)
        .distinct()
        .where(is_real_identifier(col("device_id")))
        .groupBy("device_id")
        .agg(sort_array(collect_list("app_id")).alias("apps"))
        .groupBy("apps")
        .agg(count("*").alias("devices"))
    )
    exploded_apps = app_set_counts.select(
        "*", posexplode("apps").alias("position", "app_a")
    )
    audience_sizes = exploded_apps.groupBy("app_a").agg(F.sum("devices"))
    remaining_apps = F.slice("apps", col("position") + 2, size("apps"))
    overlap_counts = (
        exploded_apps.groupBy("app_a", remaining_apps.alias("later_apps"))
        .agg(F.sum("devices").alias("devices"))
        .select("app_a", explode("later_apps").alias("app_b"), "devices")
        .groupBy("app_a", "app_b")
        .agg(F.sum("devices").alias("shared_devices"))
    )
    union_size = col("devices_a") + col("devices_b") - col("shared_devices")
    return (
        overlap_counts.join(audience_sizes.toDF("app_a", "devices_a"), "app_a")
        .join(audience_sizes.toDF("app_b", "devices_b"), "app_b")
        .select("app_a", "app_b", "shared_devices", "devices_a", "devices_b")
        .withColumn("jaccard", col("shared_devices") / union_size)
    )


def sample_devices(log: DataFrame, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all raw rows for about `share` of the devices, with `device_id` as the first column.

    Sampling uses a hash of the device ID, so it is stable across runs and across daily logs, and
    a smaller sample is a subset of a larger one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {share}")
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "device_id"), 11) / 2.0**53
    return filter_with_device_id(log.select(device_id().alias("device_id"), "*")).where(
        uniform_hash < share
    )
