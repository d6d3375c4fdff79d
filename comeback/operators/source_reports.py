"""Reports comparing an app's install sources (networks and sites)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from comeback.functions.times import DAY_SECONDS, HOUR_SECONDS, hour_start
from comeback.operators import installs
from comeback.operators.installs import seconds_since_install
from comeback.operators.keyed import join_salted
from comeback.operators.ordering import exact_quantiles
from comeback.operators.retention import compute_install_flags
from comeback.schema import APP_NETWORK_KEY, DEVICE_KEY, FLAGS, SOURCE_FIELDS

REGISTRATION_ANNOTATION = "registration"
PAYMENT_ANNOTATION = "payment"

SPIKE_BASELINE_HOURS = 168
SPIKE_MIN_INSTALLS = 5
SPIKE_FACTOR = 10


def retention_rate_aggregates() -> list[Column]:
    """Return aggregate expressions for `install_count` and the mean of each retention flag."""
    rates = (avg(flag).alias(flag.replace("ret", "rate")) for flag in FLAGS)
    return [count("*").alias("install_count"), *rates]


def compute_retention_by_source(events: DataFrame) -> DataFrame:
    """Compute the install count and retention rates per app, network and site."""
    return (
        compute_install_flags(events)
        .groupBy("app_id", *SOURCE_FIELDS)
        .agg(*retention_rate_aggregates())
    )


def count_retained_installs(events: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `install_count` and `retained_count` (returned after 24 hours) per group."""
    return (
        installs.installs_with_last_return(events)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("install_count"),
            count_if(seconds_since_install("last_return") > DAY_SECONDS).alias(
                "retained_count"
            ),
        )
    )


def compare_paid_to_organic(events: DataFrame) -> DataFrame:
    """Compare each network's retention rate with the organic rate of the same app."""
    is_organic = col("network_id").isNull()
    retention_rate = col("retained_count") / col("install_count")

    def organic_baseline(metric: Column) -> Column:
        return F.max(when(is_organic, metric)).over(Window.partitionBy("app_id"))

    return (
        count_retained_installs(events, *APP_NETWORK_KEY)
        .select(
            *APP_NETWORK_KEY,
            "install_count",
            retention_rate.alias("paid_rate"),
            coalesce(organic_baseline(col("install_count")), lit(0)).alias(
                "organic_count"
            ),
            organic_baseline(retention_rate).alias("organic_rate"),
        )
        .where(~is_organic)
        .withColumn("lift", try_divide("paid_rate", "organic_rate"))
    )


def get_top_sites(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each app's top `limit` sites by retained installs, breaking ties by fewest installs."""
    rank_window = Window.partitionBy("app_id").orderBy(
        desc("retained_count"), "install_count", *SOURCE_FIELDS
    )
    return (
        count_retained_installs(events, "app_id", *SOURCE_FIELDS)
        .dropna(subset=SOURCE_FIELDS)
        .withColumn("site_rank", row_number().over(rank_window))
        .where(col("site_rank") <= limit)
        .select(
            "app_id", "site_rank", *SOURCE_FIELDS, "install_count", "retained_count"
        )
    )


def compute_return_delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile return delay per app and network.

    The delay is the time from an install to its first return event more than 24 hours later.
    """
    delays = (
        installs.get_return_events(events, installs.build_attribution(events))
        .where(seconds_since_install() > DAY_SECONDS)
        .groupBy(*DEVICE_KEY, "network_id")
        .agg(F.min(seconds_since_install()).alias("delay"))
    )
    probabilities = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    quantiles = exact_quantiles(delays, APP_NETWORK_KEY, "delay", probabilities)
    return quantiles.withColumnRenamed("count", "retained_count")


def count_source_mismatches(events: DataFrame) -> DataFrame:
    """Count installs per app and network by the closest match between install and return source.

    Only `same_source` counts as retention, so `same_network` and `other_source` measure retention
    lost to inconsistent tagging. The last activity time is rolled up from site to network to device.
    The latest install's struct includes its site- and network-level times, which avoids a join.
    """
    last_return = F.max("last_return").alias("last_return")
    per_network = (
        installs.aggregate_source_histories(events)
        .groupBy(*DEVICE_KEY, "network_id")
        .agg(
            F.max(struct("install_time", "site_id", "last_return")).alias("site"),
            last_return,
        )
    )
    install_candidate = struct(
        "site.install_time",
        "network_id",
        col("site.last_return").alias("last_on_site"),
        col("last_return").alias("last_on_network"),
    )
    match_level = (
        when(seconds_since_install("last_on_site") > DAY_SECONDS, "same_source")
        .when(seconds_since_install("last_on_network") > DAY_SECONDS, "same_network")
        .when(seconds_since_install("last_return") > DAY_SECONDS, "other_source")
        .otherwise("no_activity")
    )
    outcomes = ("same_source", "same_network", "other_source", "no_activity")
    return (
        per_network.groupBy(*DEVICE_KEY)
        .agg(F.max(install_candidate).alias("install"), last_return)
        .select("app_id", "install.*", "last_return")
        .where(col("install_time").isNotNull())
        .withColumn("closest", match_level)
        .groupBy(*APP_NETWORK_KEY)
        .agg(*(count_if(col("closest") == name).alias(name) for name in outcomes))
    )


def compute_install_funnel(events: DataFrame) -> DataFrame:
    """Compute install, registration and payment funnel counts per app and network."""
    annotation = col("event_annotation")
    event_time = col("event_time")
    # Include install events so the inner join keeps every installed device.
    is_funnel_event = col("is_install") | annotation.isin(
        REGISTRATION_ANNOTATION, PAYMENT_ANNOTATION
    )
    funnel_events = events.where(is_funnel_event).select(
        *DEVICE_KEY, "event_annotation", "event_time"
    )
    is_registration = (annotation == REGISTRATION_ANNOTATION) & (
        seconds_since_install() >= 0
    )
    attribution = installs.build_attribution(events)
    return (
        join_salted(
            funnel_events, attribution.installs, DEVICE_KEY, attribution.is_heavy
        )
        .groupBy(*DEVICE_KEY, "network_id")
        .agg(
            F.min(when(is_registration, event_time)).alias("registered"),
            F.max(when(annotation == PAYMENT_ANNOTATION, event_time)).alias(
                "last_paid"
            ),
        )
        .groupBy(*APP_NETWORK_KEY)
        .agg(
            count("*").alias("install_count"),
            count("registered").alias("registered_count"),
            count_if(col("last_paid") >= col("registered")).alias("paying_count"),
        )
    )


def detect_site_install_spikes(events: DataFrame) -> DataFrame:
    """Run `detect_hourly_spikes` on all install events in the log."""
    return detect_hourly_spikes(installs.filter_install_events(events))


def detect_hourly_spikes(install_events: DataFrame) -> DataFrame:
    """Find hours in which a site's installs reach ten times its hourly mean over the prior week.

    An hour needs at least five installing devices to count as a spike.
    """
    baseline_window = (
        Window.partitionBy(*SOURCE_FIELDS)
        .orderBy("hour_start")
        .rangeBetween(-SPIKE_BASELINE_HOURS * HOUR_SECONDS, -HOUR_SECONDS)
    )
    install_count = col("install_count")
    prior_count = col("prior_count")
    return (
        install_events.where(col("install_time") > 0)
        .dropna(subset=SOURCE_FIELDS)
        .select(
            *DEVICE_KEY,
            *SOURCE_FIELDS,
            hour_start(col("install_time")).alias("hour_start"),
        )
        .distinct()
        .groupBy(*SOURCE_FIELDS, "hour_start")
        .agg(count("*").alias("install_count"))
        .withColumn(
            "prior_count", coalesce(F.sum(install_count).over(baseline_window), lit(0))
        )
        .where(install_count >= SPIKE_MIN_INSTALLS)
        .where(install_count * SPIKE_BASELINE_HOURS >= prior_count * SPIKE_FACTOR)
    )
