"""Install attribution: select each device's credited install and join its activity to it.

An install is an event annotated exactly `install` with a nonzero event time (an unset clock
reports 0). A *return* is a timestamped, non-install event with the same app, device, network and
site as the install.
"""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    lit,
    struct,
    when,
)

from comeback.functions.bands import band
from comeback.operators.keyed import (
    detect_hot_keys_from_counts,
    in_sample,
    join_on_keys,
    join_salted,
    deduplicate_by_key,
    order_sort_keys,
)
from comeback.operators.normalize import (
    filter_activity_events,
    filter_with_device_id,
    parse_nulls,
)
from comeback.operators.ordering import with_next_row
from comeback.schema import DAY_COLUMN, DEVICE_KEY, DEVICE_SOURCE_KEY, SOURCE_FIELDS
from comeback.workspace import checkpoint

InstallPolicy = Literal["latest", "earliest"]

# Installs are ordered by time, with ties in the same second broken by source.
INSTALL_ORDER = ("install_time", *SOURCE_FIELDS)
INSTALL_FIELDS = (*DEVICE_KEY, *INSTALL_ORDER)


class Attribution(NamedTuple):
    """The credited install per device, and a predicate matching devices that are hot keys."""

    installs: DataFrame
    is_heavy: Column | None


def install_time() -> Column:
    """Return the event time for valid installs, and null otherwise."""
    return when(col("is_install") & (col("event_time") != 0), col("event_time"))


def activity_time() -> Column:
    """Return the event time for non-install events, and null otherwise."""
    return when(~col("is_install"), col("event_time"))


def seconds_since_install(time_col: str = "event_time") -> Column:
    """Return the seconds elapsed from `install_time` to `time_col`."""
    return col(time_col) - col("install_time")


def get_install_aggregate(policy: InstallPolicy) -> Callable[[Column], Column]:
    """Return the aggregate function that selects the latest or earliest install."""
    if policy not in ("latest", "earliest"):
        raise ValueError(
            f"The install to credit is 'latest' or 'earliest', not {policy!r}"
        )
    return F.max if policy == "latest" else F.min


def filter_install_events(events: DataFrame) -> DataFrame:
    """Return all valid installs, including duplicates."""
    valid_installs = events.where(col("is_install") & (col("event_time") != 0))
    return valid_installs.withColumnRenamed("event_time", "install_time").select(
        *INSTALL_FIELDS
    )


def deduplicate_installs(
    candidates: DataFrame, policy: InstallPolicy = "latest", scope: Sequence[str] = ()
) -> DataFrame:
    """Keep one candidate install per device within each `scope` group, according to `policy`."""
    return deduplicate_by_key(
        candidates, [*scope, *DEVICE_KEY], INSTALL_ORDER, get_install_aggregate(policy)
    )


def select_credited_installs(
    events: DataFrame, policy: InstallPolicy = "latest"
) -> DataFrame:
    """Return the time, network and site of the credited install for each app and device."""
    return deduplicate_installs(filter_install_events(events), policy)


def select_credited_installs_with_counts(
    events: DataFrame, policy: InstallPolicy = "latest"
) -> DataFrame:
    """Return the credited installs with each device's distinct installs in `candidate_count`."""
    return (
        filter_install_events(events)
        .distinct()
        .groupBy(*DEVICE_KEY)
        .agg(
            get_install_aggregate(policy)(struct(*INSTALL_ORDER)).alias("picked"),
            count("*").alias("candidate_count"),
        )
        .select(*DEVICE_KEY, "picked.*", "candidate_count")
    )


def aggregate_source_histories(events: DataFrame) -> DataFrame:
    """Return the latest `install_time` and `last_return` (both nullable) per device and source."""
    return events.groupBy(*DEVICE_SOURCE_KEY).agg(
        F.max(install_time()).alias("install_time"),
        F.max(activity_time()).alias("last_return"),
    )


def installs_with_last_return(events: DataFrame) -> DataFrame:
    """Return each device's latest install and its `last_return` time, using a single scan."""
    return deduplicate_installs(
        aggregate_source_histories(events).where(col("install_time").isNotNull())
    )


def build_attribution(events: DataFrame) -> Attribution:
    """Checkpoint the credited installs for joins to `events`, detecting hot keys in the same scan."""
    is_valid_install = col("install_time").isNotNull()
    devices = checkpoint(
        events.select(*DEVICE_SOURCE_KEY, install_time().alias("install_time"))
        .withColumn("drawn", in_sample())
        .where(is_valid_install | col("drawn"))
        .groupBy(*order_sort_keys(DEVICE_KEY))
        .agg(
            F.max(when(is_valid_install, struct(*INSTALL_ORDER))).alias("picked"),
            count_if("drawn").alias("count"),
        )
    )
    installs = devices.where(col("picked").isNotNull()).select(*DEVICE_KEY, "picked.*")
    return Attribution(installs, detect_hot_keys_from_counts(devices, DEVICE_KEY))


def join_installs(df: DataFrame, attribution: Attribution) -> DataFrame:
    """Inner join on device to add `install_time`, `install_network_id` and `install_site_id`."""
    installs = attribution.installs.withColumnsRenamed(
        {name: f"install_{name}" for name in SOURCE_FIELDS}
    )
    return join_salted(df, installs, DEVICE_KEY, attribution.is_heavy)


def join_same_source(df: DataFrame, attribution: Attribution) -> DataFrame:
    """Inner join rows to their credited install on both device and source."""
    return join_salted(
        df, attribution.installs, DEVICE_SOURCE_KEY, attribution.is_heavy
    )


def filter_to_installed_devices(df: DataFrame, attribution: Attribution) -> DataFrame:
    """Keep the rows whose app and device have an install."""
    installed_devices = attribution.installs.select(*DEVICE_KEY)
    return join_salted(
        df, installed_devices, DEVICE_KEY, attribution.is_heavy, "left_semi"
    )


def get_return_events(
    events: DataFrame, attribution: Attribution, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select all return events for the credited installs, with `event_time` and `extra_cols`."""
    activity = filter_activity_events(events).select(
        *DEVICE_SOURCE_KEY, "event_time", *extra_cols
    )
    return join_same_source(activity, attribution)


def activity_with_install(events: DataFrame) -> DataFrame:
    """Inner join activity events to their device's install, adding `band` and `same_source`."""
    activity = filter_activity_events(events).select(
        *DEVICE_SOURCE_KEY, "event_name", "event_time"
    )
    same_network, same_site = (
        equal_null(name, f"install_{name}") for name in SOURCE_FIELDS
    )
    return (
        join_installs(activity, build_attribution(events))
        .withColumns(
            {
                "same_source": same_network & same_site,
                "band": band(seconds_since_install()),
            }
        )
        .drop(*SOURCE_FIELDS)
    )


def build_install_sequence(events: DataFrame) -> DataFrame:
    """Deduplicate installs by device and second, adding the `next` install's time and network."""
    unique_installs = deduplicate_by_key(
        filter_install_events(events), [*DEVICE_KEY, "install_time"], SOURCE_FIELDS
    )
    return with_next_row(unique_installs, DEVICE_KEY, "install_time", ["network_id"])


def aggregate_reinstall_transitions(events: DataFrame) -> DataFrame:
    """Compute reinstall counts and the mean time between installs per app and network pair."""
    return (
        build_install_sequence(filter_with_device_id(events))
        .where(col("next").isNotNull())
        .groupBy(
            "app_id",
            col("network_id").alias("from_network_id"),
            col("next.network_id").alias("to_network_id"),
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct("device_id").alias("device_count"),
            avg(seconds_since_install("next.install_time")).alias("mean_gap_seconds"),
        )
    )


def find_devices_without_install(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Return active devices that have no install, flagging those present in the warehouse."""
    devices = events.groupBy(*DEVICE_KEY).agg(
        count("*").alias("event_count"),
        F.min(DAY_COLUMN).alias("first_day"),
        F.max(DAY_COLUMN).alias("last_day"),
        count(install_time()).alias("installs"),
    )
    warehouse_devices = (
        parse_nulls(facts.select(*DEVICE_KEY))
        .distinct()
        .withColumn("in_warehouse", lit(True))
    )
    without_install = devices.where(col("installs") == 0).drop("installs")
    return join_on_keys(without_install, warehouse_devices, DEVICE_KEY, "left").fillna(
        False, ["in_warehouse"]
    )
