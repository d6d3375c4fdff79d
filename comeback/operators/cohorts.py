"""Install cohort reports: retention tables and curves, survival and early retention indicators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    getbit,
    greatest,
    least,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from comeback.functions.bands import BAND_START_SECONDS, day_band, in_first_day
from comeback.functions.times import day_end_seconds, epoch_day, utc_date
from comeback.operators import installs
from comeback.operators.installs import seconds_since_install
from comeback.operators.keyed import detect_hot_keys, join_on_keys
from comeback.operators.normalize import last_log_day
from comeback.operators.retention import (
    compute_install_flags,
    aggregate_install_spans,
    source_spans,
)
from comeback.operators.source_reports import retention_rate_aggregates
from comeback.operators.spans import span_bitmask
from comeback.schema import DEVICE_KEY
from comeback.workspace import checkpoint

# This many days after its install date, a whole cohort has spent a full day in the last band.
MATURE_AFTER_DAYS = 4
# A device has churned if it has been inactive for longer than this at the end of the log.
CHURN_AFTER_DAYS = 7

_MAX_CURVE_DAYS = 63


def retention_by_install_day(events: DataFrame) -> DataFrame:
    """Compute retention rates per app and install date, flagging cohorts mature enough to trust."""
    return (
        compute_install_flags(events)
        .groupBy("app_id", utc_date(col("install_time")).alias("install_day"))
        .agg(*retention_rate_aggregates())
        .withColumn(
            "mature", col("install_day") + MATURE_AFTER_DAYS <= last_log_day(events)
        )
    )


def installs_with_return_days(events: DataFrame, days: int) -> DataFrame:
    """Return each install with a `return_days` bitmask, where bit n marks a return on day n.

    Day n is (24n, 24n + 24] hours after the install, for n from 1 to `days`.
    """
    if not 1 <= days <= _MAX_CURVE_DAYS:
        raise ValueError(f"A curve covers 1 to {_MAX_CURVE_DAYS} days, not {days}")

    def day_bit(seconds: Column) -> Column:
        day = day_band(seconds)
        bit = call_function("shiftleft", lit(1).cast("long"), day)
        return when(day.between(1, days), bit).otherwise(0)

    return_days = bit_or(span_bitmask("install_time", day_bit))
    return aggregate_install_spans(source_spans(events), {"return_days": return_days})


def daily_return_rates(
    observed_installs: DataFrame, observed_days: Column
) -> DataFrame:
    """Compute the return rate per app and `day_no`, among installs observed at least that long."""
    return (
        observed_installs.groupBy(
            "app_id", "return_days", observed_days.alias("observed")
        )
        .count()
        .where(col("observed") >= 1)
        .withColumn("day_no", explode(sequence(lit(1), "observed")))
        .groupBy("app_id", "day_no")
        .agg(
            F.sum("count").alias("eligible_count"),
            F.sum(col("count") * getbit("return_days", "day_no")).alias(
                "returned_count"
            ),
        )
        .withColumn("rate", col("returned_count") / col("eligible_count"))
    )


def retention_curve(events: DataFrame, days: int = 30) -> DataFrame:
    """Compute daily return rates per app. An install counts only for days that end within the log."""
    observed_seconds = day_end_seconds(last_log_day(events)) - col("install_time")
    observed_installs = installs_with_return_days(events, days).withColumn(
        "closed_days", epoch_day(observed_seconds) - 1
    )
    return daily_return_rates(observed_installs, least("closed_days", lit(days)))


def survival_curve(events: DataFrame) -> DataFrame:
    """Compute each app's Kaplan-Meier curve over whole days from install to last return.

    Devices that are still active when the log ends are censored: at risk, but not churned.
    """
    last_active_time = greatest("install_time", "last_return")
    lifetimes = installs.installs_with_last_return(events).select(
        "app_id",
        epoch_day(last_active_time - col("install_time")).alias("day_no"),
        (
            datediff(last_log_day(events), utc_date(last_active_time))
            > CHURN_AFTER_DAYS
        ).alias("churned"),
    )
    app_window = Window.partitionBy("app_id")
    conditional_survival = 1 - col("churned_count") / col("at_risk")
    return (
        lifetimes.groupBy("app_id", "day_no")
        .agg(count("*").alias("ended"), count_if("churned").alias("churned_count"))
        .withColumn("at_risk", F.sum("ended").over(app_window.orderBy(desc("day_no"))))
        .where(col("churned_count") > 0)
        .withColumn(
            "survival", product(conditional_survival).over(app_window.orderBy("day_no"))
        )
        .select("app_id", "day_no", "at_risk", "churned_count", "survival")
    )


def first_day_event_retention(events: DataFrame) -> DataFrame:
    """Compare each app's retention beyond 72 hours with and without each first-day event."""
    is_retained = coalesce(
        seconds_since_install("last_return") > BAND_START_SECONDS["ret_72h"], lit(False)
    )
    outcomes = checkpoint(
        installs.installs_with_last_return(events)
        .withColumn("lasts", is_retained)
        .drop("last_return")
    )
    app_totals = outcomes.groupBy("app_id").agg(
        count("*").alias("app_installs"), count_if("lasts").alias("app_lasting")
    )
    attribution = installs.Attribution(outcomes, detect_hot_keys(events, DEVICE_KEY))
    event_totals = (
        installs.get_return_events(events, attribution, ["event_name"])
        .where(in_first_day(seconds_since_install()))
        .select(*DEVICE_KEY, "event_name", "lasts")
        .distinct()
        .groupBy("app_id", "event_name")
        .agg(count("*").alias("install_count"), count_if("lasts").alias("lasting"))
    )
    install_count = col("install_count")
    retained_count = col("lasting")
    rate_without = try_divide(
        col("app_lasting") - retained_count, col("app_installs") - install_count
    )
    return join_on_keys(event_totals, app_totals, ["app_id"]).select(
        "app_id",
        "event_name",
        "install_count",
        (retained_count / install_count).alias("rate_with"),
        rate_without.alias("rate_without"),
    )
