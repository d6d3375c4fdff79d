"""Empirical-Bayes retention rates, so that a site with very few installs cannot rank first.

Sites' true rates are assumed to follow a beta prior, which is fitted by maximum likelihood.
A site's smoothed rate combines its observed counts with the prior's pseudo-counts.
"""

from collections.abc import Callable
from math import lgamma

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from comeback.operators.source_reports import count_retained_installs
from comeback.schema import SOURCE_FIELDS
from comeback.workspace import checkpoint

MIN_PRIOR, MAX_PRIOR = 0.01, 1000.0

_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
_log_gamma = np.vectorize(lgamma, otypes=[float])


def _golden_section_maximize(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function by golden-section search."""
    probes = [
        high - _INVERSE_GOLDEN_RATIO * (high - low),
        low + _INVERSE_GOLDEN_RATIO * (high - low),
    ]
    values = [objective(point) for point in probes]
    while high - low > 1e-7 * high:
        if values[0] < values[1]:
            low = probes[0]
            probes = [probes[1], low + _INVERSE_GOLDEN_RATIO * (high - low)]
            values = [values[1], objective(probes[1])]
        else:
            high = probes[1]
            probes = [high - _INVERSE_GOLDEN_RATIO * (high - low), probes[0]]
            values = [objective(probes[0]), values[0]]
    return (low + high) / 2


def fit_beta_prior(
    counts: DataFrame, trials_col: str, successes_col: str
) -> tuple[float, float]:
    """Return the alpha and beta that maximize the beta-binomial likelihood of `counts`.

    The likelihood depends only on the histograms of successes, failures and trials, which Spark
    computes. With N trials in total, each has at most sqrt(2N) distinct values, so they are small
    enough to optimize over on the driver.
    """
    outcome_cols = {
        "hits": col(successes_col),
        "misses": col(trials_col) - col(successes_col),
    }
    histograms = (
        counts.withColumns(outcome_cols)
        .unpivot([], ["hits", "misses", trials_col], "kind", "value")
        .groupBy("kind", "value")
        .count()
        .collect()
    )

    def make_log_rising_factorial_sum(kind: str) -> Callable[[float], float]:
        bins = [
            (value, frequency) for name, value, frequency in histograms if name == kind
        ]
        values, frequencies = np.array(bins, dtype=float).reshape(-1, 2).T
        return lambda x: frequencies @ (_log_gamma(values + x) - lgamma(x))

    success_term, failure_term, trial_term = map(
        make_log_rising_factorial_sum, ("hits", "misses", trials_col)
    )

    def optimize_alpha(concentration: float) -> float:
        low = max(MIN_PRIOR, concentration - MAX_PRIOR)
        high = min(MAX_PRIOR, concentration - MIN_PRIOR)
        return _golden_section_maximize(
            lambda alpha: success_term(alpha) + failure_term(concentration - alpha),
            low,
            high,
        )

    def log_likelihood(concentration: float) -> float:
        alpha = optimize_alpha(concentration)
        return (
            success_term(alpha)
            + failure_term(concentration - alpha)
            - trial_term(concentration)
        )

    # The log-likelihood is concave for a fixed alpha + beta, but not in that sum: grid search first.
    grid = np.geomspace(2 * MIN_PRIOR, 2 * MAX_PRIOR, 60)
    best_index = int(
        np.argmax([log_likelihood(concentration) for concentration in grid])
    )
    concentration = _golden_section_maximize(
        log_likelihood,
        grid[max(best_index - 1, 0)],
        grid[min(best_index + 1, len(grid) - 1)],
    )
    alpha = optimize_alpha(concentration)
    alpha, beta = np.clip([alpha, concentration - alpha], MIN_PRIOR, MAX_PRIOR).tolist()
    return alpha, beta


def smoothed_site_retention(events: DataFrame) -> DataFrame:
    """Return each paid site's install counts across apps, the fitted prior and `smoothed_rate`."""
    sites = checkpoint(
        count_retained_installs(events, *SOURCE_FIELDS).dropna(subset=SOURCE_FIELDS)
    )
    alpha, beta = fit_beta_prior(sites, "install_count", "retained_count")
    smoothed_rate = (col("retained_count") + alpha) / (
        col("install_count") + alpha + beta
    )
    return sites.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "smoothed_rate": smoothed_rate,
        }
    )
