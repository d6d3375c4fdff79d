"""Fit a power law to each app's retention curve to extrapolate beyond the observed days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
)

from comeback.functions.times import day_start_seconds
from comeback.operators.cohorts import daily_return_rates, installs_with_return_days

MIN_POINTS = 3
PROJECTED_DAYS = 90


def fit_retention_decay(
    events: DataFrame, installed_before: date, days: int = 14
) -> DataFrame:
    """Estimate each app's day 1 and day 30 retention and active days per install over 90 days.

    Fits a log-log least-squares regression of return rate on day number, using the positive rates
    in the first `days` days. Choose `installed_before` so that the event log covers those days for
    every install.
    """
    installs = installs_with_return_days(events, days).where(
        col("install_time") < day_start_seconds(installed_before)
    )
    log_rate, log_day = log("rate"), log("day_no")

    def predict_rate(day: Column) -> Column:
        return exp(col("intercept") + col("slope") * log(day))

    projected_days = sequence(lit(1), lit(PROJECTED_DAYS))
    active_days = aggregate(
        projected_days, lit(0.0), lambda acc, day: acc + predict_rate(day)
    )
    return (
        daily_return_rates(installs, lit(days))
        .where(col("rate") > 0)
        .groupBy("app_id")
        .agg(
            count("*").cast("int").alias("point_count"),
            regr_slope(log_rate, log_day).alias("slope"),
            regr_intercept(log_rate, log_day).alias("intercept"),
        )
        .where(col("point_count") >= MIN_POINTS)
        .select(
            "app_id",
            "point_count",
            predict_rate(lit(1)).alias("fitted_day_1"),
            predict_rate(lit(30)).alias("fitted_day_30"),
            active_days.alias(f"active_days_{PROJECTED_DAYS}"),
        )
    )
