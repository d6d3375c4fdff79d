"""Sketch and model queries. The SQL computes the exact values they estimate or train on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comeback.models import decay, forecast, fraud, late_return, segments, smoothing
from comeback.operators import sketches
from comeback.plans import reach
from comeback.queries import definitions as sql
from comeback.queries import tables
from comeback.workspace import new_scratch_path

# Install date range of the late-return model's holdout set. Earlier installs are used for training.
HELD_OUT_FROM = date(2014, 5, 10)
HELD_OUT_UNTIL = date(2014, 5, 22)
# The decay model is fitted to installs before this date.
DECAY_INSTALLS_UNTIL = date(2014, 5, 14)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per app, for each day partition and for the whole log."""
    daily_sketches = sketches.build_daily_device_sketches(
        tables.events(spark, data_dir), "app_id"
    )
    return sketches.estimate_daily_and_total_devices(daily_sketches, "app_id")


EXACT_APP_DEVICES_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT app_id, d, count(DISTINCT device_id) FROM clean WHERE device_id IS NOT NULL
GROUP BY app_id, ROLLUP (d)"""


def approx_network_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per network in each eight-day window from stored daily sketches."""
    sketch_path = new_scratch_path(spark, "sketches")
    reach.store_network_sketches(tables.read_event_log(spark, data_dir), sketch_path)
    return reach.estimate_network_reach(spark, sketch_path)


EXACT_NETWORK_REACH_SQL = f"""
WITH {sql.CLEAN_CTE},
visits AS (SELECT DISTINCT network_id, d, device_id FROM clean WHERE device_id IS NOT NULL)
SELECT r.network_id, r.d, count(DISTINCT device_id)
FROM (SELECT DISTINCT network_id, d FROM visits) r
JOIN visits v ON {sql.null_safe_join_condition("r", "v", "network_id")} AND v.d BETWEEN r.d AND r.d + 7
GROUP BY ALL"""


def approx_activity_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from install to activity for each app."""
    return sketches.estimate_activity_age_quantiles(tables.events(spark, data_dir))


SORTED_RETURN_AGES_SQL = f"""
WITH {sql.ATTRIBUTION_CTES} SELECT app_id, list_sort(list(age)) FROM returns WHERE age >= 0 GROUP BY 1"""


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholder or cloned IDs: values making up 0.1% or more of an identifier field."""
    return sketches.find_frequent_identifiers(tables.read_event_log(spark, data_dir))


IDENTIFIER_COUNTS_SQL = """
SELECT field_name, id_value, count(*)
FROM attribution UNPIVOT (id_value FOR field_name IN (ios_ifa, android_id, open_udid))
GROUP BY ALL"""


def predict_late_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each install's probability of returning after three days, with its actual label."""
    events = tables.events(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    return late_return.backtest(events, HELD_OUT_FROM, HELD_OUT_UNTIL, model_path)


LATE_RETURN_LABELS_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT app_id, device_id, install_time >= epoch(DATE '{HELD_OUT_FROM}') AS held_out,
    max(CASE WHEN age > 259200 THEN 1 ELSE 0 END) AS label,
    count(*) FILTER (age BETWEEN 0 AND 86400) AS early_returns
FROM returns WHERE install_time < epoch(DATE '{HELD_OUT_UNTIL}') GROUP BY ALL"""


def smoothed_site_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each site's retention rate toward the overall rate according to its uncertainty."""
    return smoothing.smoothed_site_retention(tables.events(spark, data_dir))


SITE_COUNTS_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT network_id, site_id, count(*) AS install_count, count(*) FILTER (mask > 0) AS retained_count
FROM outcomes WHERE network_id IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL"""


def fit_retention_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law retention decay curve for each app and project its active days."""
    return decay.fit_retention_decay(
        tables.events(spark, data_dir), DECAY_INSTALLS_UNTIL
    )


FIT_RETENTION_DECAY_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
days AS (
    SELECT app_id, device_id, n,
        max(CASE WHEN age > 86400 * n AND age <= 86400 * (n + 1) THEN 1 ELSE 0 END) AS returned
    FROM (SELECT *, unnest(range(1, 15)) AS n FROM returns)
    WHERE install_time < epoch(DATE '{DECAY_INSTALLS_UNTIL}') GROUP BY ALL),
points AS (SELECT app_id, n, avg(returned) AS rate FROM days GROUP BY ALL HAVING rate > 0),
fits AS (
    SELECT app_id, CAST(count(*) AS INT) AS point_count,
        exp(regr_intercept(ln(rate), ln(n))) AS scale, regr_slope(ln(rate), ln(n)) AS power
    FROM points GROUP BY app_id HAVING point_count >= 3)
SELECT app_id, point_count, scale AS fitted_day_1, scale * pow(30, power) AS fitted_day_30,
    scale * list_sum([pow(n, power) FOR n IN range(1, 91)]) AS active_days_90
FROM fits"""


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign app users to five engagement segments."""
    return segments.segment_devices(tables.events(spark, data_dir))


DEVICE_USAGE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT app_id, device_id, count(*) AS event_count, count(DISTINCT d) AS day_count,
    count(DISTINCT event_name) AS name_count
FROM clean WHERE device_id IS NOT NULL GROUP BY ALL"""


def suspicious_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paid site for install fraud."""
    return fraud.score_suspicious_sites(tables.events(spark, data_dir))


def forecast_young_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast final retention, with intervals, for the last two weeks' cohorts by network."""
    return forecast.forecast_young_cohorts(tables.events(spark, data_dir))
