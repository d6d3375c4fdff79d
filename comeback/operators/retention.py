"""Install retention: whether a device returned under the source credited with its install.

The log is scanned once, without joins. Events are aggregated into daily spans per device and
source, each source is measured from its own latest install, and each device keeps the source with
the latest install overall. Every step is bounded by the number of days or aggregated map-side, so
even a placeholder identifier with a third of all events causes no task skew.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    equal_null,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from comeback.functions.bands import (
    band_bit,
    band_starts,
    distinct_identifiers,
    identifier_field_index,
)
from comeback.functions.devices import identifier_choice
from comeback.functions.times import DAY_SECONDS, day_start_seconds, utc_date
from comeback.operators import installs
from comeback.operators.installs import INSTALL_FIELDS, InstallPolicy
from comeback.operators.keyed import order_sort_keys
from comeback.operators.normalize import (
    filter_activity_events,
    filter_with_device_id,
    normalize_events,
)
from comeback.operators.ordering import forward_asof_join
from comeback.operators.spans import build_daily_spans, span_bitmask
from comeback.schema import (
    DAY_COLUMN,
    DEVICE_KEY,
    DEVICE_SOURCE_KEY,
    FLAGS,
    IDENTIFIER_FIELDS,
    RETENTION_FIELDS,
)


def source_spans(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build daily spans of installs and other activity per device and source."""
    return build_daily_spans(
        events,
        [*scope, *DEVICE_SOURCE_KEY],
        install=installs.install_time(),
        seen=installs.activity_time(),
    )


def filter_spans_since_install(spans: DataFrame) -> DataFrame:
    """Drop the `source_spans` that end before the latest install for their device and source."""
    latest_install = F.max("last_install").over(
        Window.partitionBy(*order_sort_keys(DEVICE_SOURCE_KEY))
    )
    is_stale = greatest("last_install", "last_seen") < latest_install
    return (
        spans.withColumn("is_spent", is_stale)
        .where("is_spent IS NOT TRUE")
        .drop("is_spent")
    )


def aggregate_install_spans(
    spans: DataFrame,
    aggregates: Mapping[str, Column],
    which: InstallPolicy = "latest",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each device's credited install with `aggregates` over the spans of its source.

    The aggregates may reference `install_time`. Each `scope` group is processed independently.
    """
    keys = order_sort_keys([*DEVICE_SOURCE_KEY, *scope])
    install_col = "last_install" if which == "latest" else "first_install"
    install_time = installs.get_install_aggregate(which)(col(install_col)).over(
        Window.partitionBy(*keys)
    )
    source_aggs = (
        spans.withColumn("install_time", install_time)
        .where(col("install_time").isNotNull())
        .groupBy(*scope, *INSTALL_FIELDS)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    return installs.deduplicate_installs(source_aggs, which, scope)


def compute_install_masks(
    spans: DataFrame, which: InstallPolicy = "latest", scope: Sequence[str] = ()
) -> DataFrame:
    """Return each device's credited install with the `mask` of bands in which it returned."""
    return aggregate_install_spans(
        spans, {"mask": bit_or(span_bitmask("install_time"))}, which, scope
    )


def mask_to_flags(df: DataFrame) -> DataFrame:
    """Replace the `mask` column with the three retention flags."""
    return df.withColumns(identifier_field_index(col("mask"))).drop("mask")


def flags_to_mask(df: DataFrame) -> DataFrame:
    """Replace the three retention flags with a `mask` column."""
    return df.withColumn("mask", distinct_identifiers()).drop(*FLAGS)


def retained(df: DataFrame) -> DataFrame:
    """Keep rows with at least one retention flag set."""
    return df.where(distinct_identifiers() > 0)


def compute_install_flags(
    events: DataFrame, which: InstallPolicy = "latest"
) -> DataFrame:
    """Return every credited install with its time, source and three retention flags."""
    return mask_to_flags(compute_install_masks(source_spans(events), which))


def install_retention(
    events: DataFrame,
    *,
    which: InstallPolicy = "latest",
    retained_only: bool = True,
    drop_anonymous: bool = False,
    cohort_day: date | None = None,
) -> DataFrame:
    """Return the install's network, site and three retention flags per app and device.

    Args:
        which: The install to credit when a device has several.
        retained_only: Exclude devices with no flag set. Pass False to compute retention rates.
        drop_anonymous: Ignore events without an identifier, which otherwise count as one device
            per app.
        cohort_day: Ignore installs after this UTC day. Return events are not filtered by date.
    """
    if drop_anonymous:
        events = filter_with_device_id(events)
    if cohort_day:
        in_cohort = col("event_time") < day_start_seconds(cohort_day) + DAY_SECONDS
        events = events.where(~col("is_install") | in_cohort)
    flags = compute_install_flags(events, which).drop("install_time")
    return retained(flags) if retained_only else flags


def build_retention_facts(event_log: DataFrame) -> DataFrame:
    """Build fact table rows: the `install_retention` columns plus `user_id_type`.

    `user_id_type` names the identifier field that supplied the device ID on the install event.
    """
    events = normalize_events(event_log, extra=[identifier_choice().alias("choice")])
    id_field_index = when(col("last_install") == col("install_time"), col("choice"))
    aggregates = {
        "mask": bit_or(span_bitmask("install_time")),
        "choice": F.min(id_field_index),
    }
    flags = retained(
        mask_to_flags(
            aggregate_install_spans(source_spans(events, ["choice"]), aggregates)
        )
    )
    id_field_name = get(lit(list(IDENTIFIER_FIELDS)), "choice")
    return flags.select(*RETENTION_FIELDS, id_field_name.alias("user_id_type"))


def compute_sliding_retention(
    events: DataFrame, run_days: Sequence[date], window_days: int
) -> DataFrame:
    """Compute `install_retention` over the `window_days` day partitions starting at each `run_day`.

    The log is aggregated once, and a source's spans are replicated only to runs whose window
    overlaps its range of install partitions.
    """
    source_window = Window.partitionBy(*order_sort_keys(DEVICE_SOURCE_KEY))
    install_partition = when(col("last_install").isNotNull(), col(DAY_COLUMN))
    install_partition_bounds = {
        "installs_from": F.min(install_partition).over(source_window),
        "installs_until": F.max(install_partition).over(source_window),
    }
    first_run = greatest(DAY_COLUMN, "installs_from") - (window_days - 1)
    last_run = least(DAY_COLUMN, "installs_until")
    run_spans = (
        source_spans(events, [DAY_COLUMN])
        .withColumns(install_partition_bounds)
        .where(col("installs_from").isNotNull() & (first_run <= last_run))
        .withColumn("run_day", explode(sequence(first_run, last_run)))
        .where(col("run_day").isin(list(run_days)))
    )
    return retained(
        mask_to_flags(compute_install_masks(run_spans, scope=["run_day"]))
    ).drop("install_time")


def compute_retention_per_install(events: DataFrame) -> DataFrame:
    """Compute retention flags for every install from returns before the device's next install."""

    def is_before_next_install(time_col: str) -> Column:
        return col("next").isNull() | (col(time_col) < col("next.install_time"))

    install_sequence = installs.build_install_sequence(events)
    # Only installs over a day apart reach a band, so a device has few left-side join rows per day.
    start_times = array(*band_starts(col("install_time")).values())
    install_bands = install_sequence.withColumn("event_time", explode(start_times))
    install_bands = install_bands.where(is_before_next_install("event_time"))
    first_returns = forward_asof_join(
        install_bands,
        filter_activity_events(events),
        DEVICE_SOURCE_KEY,
        "event_time",
        "return",
    )
    return mask_to_flags(
        first_returns.where(is_before_next_install("return"))
        .unionByName(install_sequence, allowMissingColumns=True)
        .groupBy(*INSTALL_FIELDS)
        .agg(bit_or(band_bit(installs.seconds_since_install("return"))).alias("mask"))
    )


def compute_late_event_impact(events: DataFrame) -> DataFrame:
    """Return the devices whose mask changes when late-arriving events are included.

    An event is late if its day partition is after its event date. A mask is null if its view of
    the log (on-time or full) has no install for the device.
    """
    is_late = col(DAY_COLUMN) > utc_date(col("event_time"))
    spans = source_spans(events.withColumn("is_late", is_late), ["is_late"])
    views = when(col("is_late"), lit(["full"])).otherwise(lit(["on_time", "full"]))
    masks = compute_install_masks(
        spans.withColumn("view", explode(views)), scope=["view"]
    )
    return (
        masks.groupBy(*DEVICE_KEY)
        .agg(
            *(
                F.max(when(col("view") == view, col("mask"))).alias(f"{view}_mask")
                for view in ("on_time", "full")
            )
        )
        .where(~equal_null("on_time_mask", "full_mask"))
    )
