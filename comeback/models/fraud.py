"""Scores paid sites for install fraud.

Every device that a site claims an app install for is checked for four signals:

- *burst*: it installed in one of the site's spike hours.
- *idle*: it never returned, not even in the first minutes.
- *recycled*: its identifier is a placeholder, or another source claims it for the same app.
- *retained*: it returned after 24 hours. Device farms have too few of these, and bots too many.

The site's rate for each signal is compared with the pooled rate of all other sites.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from comeback.functions.devices import is_real_identifier
from comeback.functions.times import DAY_SECONDS
from comeback.operators.installs import (
    seconds_since_install,
    aggregate_source_histories,
)
from comeback.operators.keyed import with_aggregates
from comeback.operators.source_reports import detect_hourly_spikes
from comeback.schema import DEVICE_KEY, SOURCE_FIELDS
from comeback.workspace import checkpoint

SIGNALS = ("burst", "idle", "recycled", "retained")
TWO_SIDED_SIGNALS = ("retained",)

# Legitimate sites vary too. Assuming this correlation between a site's installs keeps a large site
# from being flagged for a small difference.
SITE_CORRELATION = 0.05
SUSPICIOUS_SCORE_THRESHOLD = 5.0


def _count_signals(events: DataFrame) -> DataFrame:
    install_claims = checkpoint(
        aggregate_source_histories(events).where(col("install_time").isNotNull())
    )
    burst_counts = (
        detect_hourly_spikes(install_claims)
        .groupBy(*SOURCE_FIELDS)
        .agg(F.sum("install_count").alias("burst"))
    )
    lifetime = coalesce(seconds_since_install("last_return"), lit(0))
    is_recycled = (col("claimants") > 1) | ~is_real_identifier(col("device_id"))
    return (
        with_aggregates(install_claims, DEVICE_KEY, claimants=count("*"))
        .dropna(subset=SOURCE_FIELDS)
        .groupBy(*SOURCE_FIELDS)
        .agg(
            count("*").alias("install_count"),
            count_if(lifetime <= 0).alias("idle"),
            count_if(is_recycled).alias("recycled"),
            count_if(lifetime > DAY_SECONDS).alias("retained"),
        )
        .join(burst_counts, list(SOURCE_FIELDS), "left")
        .fillna(0, ["burst"])
    )


def _binomial_deviance(signal: str) -> Column:
    """Return the binomial deviance of a site's rate from other sites', on a squared z-score scale."""
    install_count = col("install_count")
    rate = col(f"{signal}_share")
    baseline = (col(f"total.{signal}") - col(signal) + 1) / (
        col("total.install_count") - install_count + 2
    )

    def kl_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    effective_installs = install_count / (1 + (install_count - 1) * SITE_CORRELATION)
    deviance = (
        2
        * effective_installs
        * (kl_term(rate, baseline) + kl_term(1 - rate, 1 - baseline))
    )
    should_score = lit(signal in TWO_SIDED_SIGNALS) | (rate > baseline)
    return when(should_score, greatest(deviance, lit(0.0))).otherwise(0.0)


def score_suspicious_sites(events: DataFrame) -> DataFrame:
    """Return each paid site's signal rates, `score`, `main_sign` and `suspicious` flag.

    The score is the site's distance from the others in standard deviations, across all signals.
    """
    sites = checkpoint(_count_signals(events))
    totals = struct(*(F.sum(name).alias(name) for name in ("install_count", *SIGNALS)))
    rates = {
        f"{signal}_share": col(signal) / col("install_count") for signal in SIGNALS
    }
    deviances = {f"{signal}_surprise": _binomial_deviance(signal) for signal in SIGNALS}
    score = sqrt(sum(map(col, deviances)))
    top_signal_index = array_position(array(*deviances), greatest(*deviances)).cast(
        "int"
    )
    return (
        sites.withColumns({"total": sites.agg(totals).scalar(), **rates})
        .withColumns(deviances)
        .select(
            *SOURCE_FIELDS,
            "install_count",
            *rates,
            score.alias("score"),
            element_at(lit(list(SIGNALS)), top_signal_index).alias("main_sign"),
            (score >= SUSPICIOUS_SCORE_THRESHOLD).alias("suspicious"),
        )
    )
