"""Minimum covariance determinant (MCD) estimation for many cohorts at once, in Spark SQL.

The MCD estimate is the mean and covariance of the most concentrated subset of a cohort, which makes
it robust to outliers. It is computed with concentration steps (C-steps; Rousseeuw and Van Driessen,
1999): select the points closest to the current estimate and refit. Each step is one aggregation
into narrow distance buckets (the `shell` column), so no cohort is ever sorted or held in one task.
"""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    median,
    rint,
    sqrt,
    when,
)

from comeback.llm.frames import join_with_auto_broadcast, estimate_size_bytes
from comeback.workspace import checkpoint

logger = logging.getLogger(__name__)

MAX_STEPS = 30
# The fit has converged once no cohort's log-determinant decreases by more than this.
TOLERANCE = 0.02
# Reweighting uses the points inside the ellipsoid that covers this fraction of Gaussian data.
REWEIGHTED_SHARE = 0.975

_SHELLS_PER_LOG_UNIT = 32


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    return sum(
        exp((shape + k) * log(x) - x - lgamma(shape + k + 1)) for k in range(400)
    )


def chi_square_quantile(share: float, dof: int) -> float:
    low, high = 0.0, 300.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def squared_mahalanobis_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance of `point` given `centre` and `precision`."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * size + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(size), 2)
    )
    return F.expr(f"abs({' + '.join(terms)})")


def adjust_for_noise(noise_stddevs: Sequence[Column]) -> Column:
    """Shrink `point` towards `centre` as if its own noise were added to the estimated variance."""
    point = col("point")
    centre = col("centre")
    size = len(noise_stddevs)
    scales = (
        sqrt(1 + col("precision")[i * (size + 1)] * stddev**2)
        for i, stddev in enumerate(noise_stddevs)
    )
    adjusted = (
        centre[i] + (point[i] - centre[i]) / scale for i, scale in enumerate(scales)
    )
    return when(point.isNotNull(), array(*adjusted))


def _moment_expressions(size: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(size), 2)
    first_moments = {f"m{i}": f"point[{i}]" for i in range(size)}
    return first_moments | {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}


def _invert_scatter(estimates: DataFrame, size: int) -> DataFrame:
    """Replace `scatter` with `precision` and `log_det`, computed with the sweep operator."""
    row, column = f"(n div {size})", f"(n % {size})"
    pivot = f"state.cells[k * {size + 1}]"
    sweep_sql = f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', scatter, 'log_det', 0D),
            (state, k) -> named_struct(
                'cells', transform(state.cells, (cell, n) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - state.cells[{row} * {size} + k]
                        * state.cells[k * {size} + {column}] / {pivot} END),
                'log_det', state.log_det + ln({pivot})))"""
    inverse_columns = {
        "precision": F.expr("transform(swept.cells, cell -> -cell)"),
        "log_det": col("swept.log_det"),
    }
    swept_estimates = estimates.withColumn("swept", F.expr(sweep_sql))
    return swept_estimates.withColumns(inverse_columns).drop("swept", "scatter")


def _estimate_centre_and_scatter(
    buckets: DataFrame, weight: Column, share: float, min_stddevs: Sequence[float]
) -> DataFrame:
    """Estimate centre and scatter from weighted buckets covering each cohort's inner `share`."""
    size = len(min_stddevs)
    # Truncating Gaussian data underestimates its covariance, so apply a consistency correction.
    correction = share / chi_square_cdf(chi_square_quantile(share, size), size + 2)
    scatter_exprs = (
        f"{correction}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_stddevs[i] ** 2}D"
        for i, j in product(range(size), repeat=2)
    )
    means = (
        F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
        for name in _moment_expressions(size)
    )
    estimates = (
        buckets.withColumn("weight", weight)
        .groupBy("cohort")
        .agg(F.min("lowest").alias("lowest"), *means)
        .selectExpr(
            "cohort",
            "lowest",
            f"array({', '.join(f'm{i}' for i in range(size))}) AS centre",
            f"array({', '.join(scatter_exprs)}) AS scatter",
        )
    )
    return checkpoint(_invert_scatter(estimates, size))


def _initialize_estimates(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Initialize each cohort with its medians and a diagonal precision matrix.

    Rounding limits the number of distinct values the median aggregate has to track.
    """
    size = len(min_stddevs)
    bin_widths = [stddev / 4 for stddev in min_stddevs]
    medians = (
        median(rint(col("point")[i] / width)) * width
        for i, width in enumerate(bin_widths)
    )
    precision_sql = ", ".join(
        f"{(i == j) / min_stddevs[i] ** 2}D" for i, j in product(range(size), repeat=2)
    )
    infinity = lit(float("inf"))
    return checkpoint(
        points.groupBy("cohort")
        .agg(array(*medians).alias("centre"), count("*").alias("n"))
        .where(col("n") >= min_points)
        .withColumn("precision", F.expr(f"array({precision_sql})"))
        .withColumns({"log_det": infinity, "lowest": infinity})
        .drop("n")
    )


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    min_points: int = 1,
) -> DataFrame:
    """Fit the reweighted MCD `centre` and row-major `precision` per `cohort` of `point` arrays.

    `support_fraction` is the fraction of each cohort assumed to be inliers. The squares of
    `min_stddevs` are added to the diagonal of the scatter matrix, which keeps it invertible when
    most points share the same value. Cohorts with fewer than `min_points` points are omitted.
    `points` is scanned once per step, so it should be materialized.
    """
    size = len(min_stddevs)
    estimates = _initialize_estimates(points, min_stddevs, min_points)
    lookup_bytes = 2 * estimate_size_bytes(estimates)
    bucket = floor(
        F.log1p(squared_mahalanobis_distance(size)) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")
    sums = [
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _moment_expressions(size).items()
    ]

    def bucket_by_distance(current_estimates: DataFrame) -> DataFrame:
        return (
            join_with_auto_broadcast(
                points, current_estimates, ["cohort"], lookup_bytes=lookup_bytes
            )
            .groupBy("cohort", bucket)
            .agg(
                F.expr("count(*) AS n"),
                F.expr("min(least(lowest, log_det)) AS lowest"),
                *sums,
            )
        )

    cohort_window = Window.partitionBy("cohort")
    preceding_count = F.sum("n").over(cohort_window.orderBy("shell")) - col("n")
    remaining_count = (
        ceil(F.sum("n").over(cohort_window) * support_fraction) - preceding_count
    )
    support_weight = greatest(lit(0.0), least(lit(1.0), remaining_count / col("n")))
    for _ in range(MAX_STEPS):
        estimates = _estimate_centre_and_scatter(
            bucket_by_distance(estimates), support_weight, support_fraction, min_stddevs
        )
        if estimates.where(col("log_det") < col("lowest") - TOLERANCE).isEmpty():
            break
    else:
        logger.warning(
            "The covariance estimates have not converged in %d steps", MAX_STEPS
        )

    max_bucket = (
        log1p(chi_square_quantile(REWEIGHTED_SHARE, size)) * _SHELLS_PER_LOG_UNIT
    )
    inlier_weight = (col("shell") <= max_bucket).cast("double")
    reweighted = _estimate_centre_and_scatter(
        bucket_by_distance(estimates), inlier_weight, REWEIGHTED_SHARE, min_stddevs
    )
    return reweighted.select("cohort", "centre", "precision")
