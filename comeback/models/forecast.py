"""Forecast the final retention rates of recent install cohorts.

A recent cohort's retention flags are incomplete because bands are still open and events arrive
late. The install-to-flag lag distribution of older installs captures both effects, up to the length
of the event log. Combining this completion curve with a final rate estimated for the app and source
gives the probability that an unflagged install will eventually be flagged. Insurers use the same
method to reserve for unreported claims (Bornhuetter and Ferguson, 1972).
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    datediff,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from comeback.functions.bands import MASK_BITS
from comeback.functions.times import utc_date
from comeback.operators.keyed import with_aggregates
from comeback.operators.normalize import last_log_day
from comeback.operators.retention import aggregate_install_spans, source_spans
from comeback.operators.spans import span_bitmask
from comeback.schema import DAY_COLUMN, FLAGS, SOURCE_FIELDS
from comeback.workspace import checkpoint

COHORT = ("app_id", *SOURCE_FIELDS, "install_day", "flag")

# Smoothing pseudocount added to both the observed and expected flag counts of an app or source.
PRIOR_FLAGS = 6.0
# Prevents the prediction interval of a very large cohort from shrinking to zero width.
MIN_COHORT_CORRELATION = 0.001

_MAX_RATE = 0.99


def count_flag_arrivals(events: DataFrame) -> DataFrame:
    """Count all installs by cohort, `age_days` and flag arrival `lag` (null if not yet flagged).

    Age and lag are measured from the install's arrival date, so clock skew cannot inflate them.
    """

    def first_arrival_date(condition: Column) -> Column:
        return F.min(when(condition, col(DAY_COLUMN)))

    bitmask = span_bitmask("install_time")
    aggregates = {
        flag: first_arrival_date(bitmask.bitwiseAND(bit) != 0)
        for flag, bit in MASK_BITS.items()
    }
    aggregates["install_landed"] = first_arrival_date(
        col("last_install") == col("install_time")
    )
    lag = datediff(greatest("flag_landed", "install_landed"), "install_landed")
    return (
        aggregate_install_spans(source_spans(events, [DAY_COLUMN]), aggregates)
        .withColumn("install_day", utc_date(col("install_time")))
        .withColumn("age_days", datediff(last_log_day(events), "install_landed"))
        .unpivot(
            [*COHORT[:-1], "age_days", "install_landed"],
            list(FLAGS),
            "flag",
            "flag_landed",
        )
        .withColumn("lag", when(col("flag_landed").isNotNull(), lag))
        .groupBy(*COHORT, "age_days", "lag")
        .count()
    )


def _overall_rate_and_completion(arrivals: DataFrame) -> tuple[Column, Column]:
    """Return the overall final rate for each row's flag and the completion factor at its age."""
    # Safe to collect: ages and lags are bounded by the number of days in the event log.
    unpivoted = arrivals.unpivot(
        ["flag", "count"], ["age_days", "lag"], "measure", "days"
    ).dropna()
    rows = unpivoted.groupBy("flag", "measure", "days").sum("count").collect()
    num_days = 1 + max((row.days for row in rows), default=0)
    rates, curves = [], []
    for flag in FLAGS:
        histograms = {"age_days": np.zeros(num_days), "lag": np.zeros(num_days)}
        for _, measure, days, count in (row for row in rows if row.flag == flag):
            histograms[measure][days] = count
        installs_by_age, flags_by_lag = histograms.values()
        # Divide each lag's flag count by the installs old enough to have reached that lag. A
        # pseudocount of one flag, spread evenly over lags, keeps the curve defined and increasing.
        exposure = installs_by_age[::-1].cumsum()[::-1] + 1
        arrival_rates = flags_by_lag / exposure + 1 / (num_days * exposure[0])
        curve = np.minimum(arrival_rates.cumsum() / arrival_rates.sum(), 1)
        rates += [
            lit(flag),
            lit(float((flags_by_lag.sum() + 1) / (installs_by_age @ curve + 2))),
        ]
        curves += [lit(flag), lit(curve)]
    rate, curve = (create_map(*pairs)[col("flag")] for pairs in (rates, curves))
    return rate, curve[col("age_days")]


def _adjust_rate(cohorts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Scale `rate` by the smoothed ratio of observed to expected flags to date, per `keys`."""
    expected = F.sum(col("install_count") * col("rate") * col("landed"))
    with_totals = with_aggregates(
        cohorts, ["flag", *keys], seen=F.sum("flagged"), expected=expected
    )
    factor = (col("seen") + PRIOR_FLAGS) / (col("expected") + PRIOR_FLAGS)
    rate = least(col("rate") * factor, lit(_MAX_RATE))
    return with_totals.withColumn("rate", rate).drop("seen", "expected")


def _compute_cohort_moments(arrivals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and variance of to-date and future flag counts per cohort within `by`."""
    overall_rate, completion_factor = _overall_rate_and_completion(arrivals)
    cohorts = checkpoint(
        arrivals.groupBy(*COHORT, "age_days")
        .agg(
            F.sum("count").alias("install_count"),
            F.sum(when(col("lag").isNotNull(), col("count")).otherwise(0)).alias(
                "flagged"
            ),
        )
        .withColumns({"rate": overall_rate, "landed": completion_factor})
    )

    def sum_binomial_moments(name: str, trials: Column, prob: Column) -> list[Column]:
        mean = trials * prob
        return [
            F.sum(mean).alias(name),
            F.sum(mean * (1 - prob)).alias(f"{name}_variance"),
        ]

    installs = col("install_count")
    prob_to_date = col("rate") * col("landed")
    prob_future = (col("rate") - prob_to_date) / (1 - prob_to_date)
    return (
        _adjust_rate(checkpoint(_adjust_rate(cohorts, ["app_id"])), SOURCE_FIELDS)
        .groupBy(*by, "install_day", "flag")
        .agg(
            F.sum(installs).alias("install_count"),
            F.sum("flagged").alias("flagged"),
            *sum_binomial_moments("by_now", installs, prob_to_date),
            *sum_binomial_moments("to_come", installs - col("flagged"), prob_future),
        )
    )


def _cohort_correlation(cohorts: DataFrame) -> Column:
    """Estimate the intra-cohort correlation from the overdispersion of observed flag counts."""
    variance = col("by_now_variance")
    excess_variance = F.sum((col("flagged") - col("by_now")) ** 2 - variance)
    correlation = try_divide(
        excess_variance, F.sum(variance * (col("install_count") - 1))
    )
    return cohorts.agg(greatest(correlation, lit(MIN_COHORT_CORRELATION))).scalar()


def forecast_young_cohorts(
    events: DataFrame,
    by: Sequence[str] = ("network_id",),
    recent_days: int = 14,
    confidence: float = 0.9,
) -> DataFrame:
    """Return the observed rate, forecast rate and prediction interval per recent cohort and flag.

    Cohorts are grouped by install date and `by`, which may include app, network and site. Only
    cohorts from the last `recent_days` days of the event log are returned. The forecast is the
    final rate for the installs known so far, however late their return events occur or arrive.
    """
    cohorts = checkpoint(
        _compute_cohort_moments(checkpoint(count_flag_arrivals(events)), by)
    )

    installs, flagged, future_flags = map(col, ("install_count", "flagged", "to_come"))
    unflagged = installs - flagged
    variance_inflation = 1 + greatest(unflagged - 1, lit(0)) * _cohort_correlation(
        cohorts
    )
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    # Flag counts are discrete, so apply a continuity correction of 0.5.
    margin = z_score * sqrt(col("to_come_variance") * variance_inflation) - 0.5
    lower_bound = least(greatest(floor(future_flags - margin), lit(0)), future_flags)
    upper_bound = greatest(least(ceil(future_flags + margin), unflagged), future_flags)
    days_ago = datediff(last_log_day(events), "install_day")
    return cohorts.where(days_ago.between(0, recent_days - 1)).select(
        *by,
        "install_day",
        "flag",
        "install_count",
        (flagged / installs).alias("observed_rate"),
        ((flagged + future_flags) / installs).alias("forecast_rate"),
        ((flagged + lower_bound) / installs).alias("low_rate"),
        ((flagged + upper_bound) / installs).alias("high_rate"),
    )
