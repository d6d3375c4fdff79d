"""Retention reports by source and by cohort."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import cohorts, installs, source_reports
from comeback.queries import definitions as sql
from comeback.queries import tables

_RATES = """count(*) AS install_count,
    avg(ret_24h) AS rate_24h, avg(ret_48h) AS rate_48h, avg(ret_72h) AS rate_72h"""


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute install retention rates by app, network and site."""
    return source_reports.compute_retention_by_source(tables.events(spark, data_dir))


RETENTION_BY_SOURCE_SQL = f"""
WITH {sql.ATTRIBUTION_CTES} SELECT app_id, network_id, site_id, {_RATES} FROM outcomes GROUP BY ALL"""


def paid_versus_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each network's retention rate with the same app's organic retention rate."""
    return source_reports.compare_paid_to_organic(tables.events(spark, data_dir))


PAID_VERSUS_ORGANIC_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
rates AS (
    SELECT app_id, network_id, count(*) AS n, avg(CAST(mask > 0 AS INT)) AS rate
    FROM outcomes GROUP BY ALL)
SELECT p.app_id, p.network_id, p.n AS install_count, p.rate AS paid_rate,
    COALESCE(o.n, 0) AS organic_count, o.rate AS organic_rate, p.rate / NULLIF(o.rate, 0) AS lift
FROM rates p LEFT JOIN rates o ON {sql.null_safe_join_condition("p", "o", "app_id")} AND o.network_id IS NULL
WHERE p.network_id IS NOT NULL"""


def top_sites_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sites per app by retained install count."""
    return source_reports.get_top_sites(tables.events(spark, data_dir))


TOP_SITES_PER_APP_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
sites AS (
    SELECT app_id, network_id, site_id, count(*) AS install_count,
        count(*) FILTER (mask > 0) AS retained_count
    FROM outcomes WHERE network_id IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL)
SELECT app_id,
    CAST(row_number() OVER (PARTITION BY app_id
        ORDER BY retained_count DESC, install_count, network_id, site_id) AS INT) AS site_rank,
    network_id, site_id, install_count, retained_count
FROM sites QUALIFY site_rank <= 10"""


def return_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p90 return delay of retained devices, by app and network."""
    return source_reports.compute_return_delay_quantiles(tables.events(spark, data_dir))


RETURN_DELAY_QUANTILES_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
delays AS (
    SELECT app_id, device_id, network_id, min(age) AS delay
    FROM returns WHERE age > 86400 GROUP BY ALL)
SELECT app_id, network_id, count(*) AS retained_count,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(delay))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM delays GROUP BY app_id, network_id"""


def source_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the retention each network loses when later events have a different source."""
    return source_reports.count_source_mismatches(tables.events(spark, data_dir))


SOURCE_MISMATCH_SQL = f"""
WITH {sql.ACTIVITY_CTES},
closest AS (
    SELECT i.app_id, i.device_id, i.network_id, min(CASE
        WHEN a.age IS NULL THEN 4
        WHEN {sql.null_safe_join_condition("a", "i", "network_id, site_id")} THEN 1
        WHEN {sql.null_safe_join_condition("a", "i", "network_id")} THEN 2 ELSE 3 END) AS step
    FROM installs i LEFT JOIN (FROM activity WHERE age > 86400) a
        ON {sql.null_safe_join_condition("a", "i", "app_id, device_id")}
    GROUP BY ALL)
SELECT app_id, network_id,
    count(*) FILTER (step = 1) AS same_source, count(*) FILTER (step = 2) AS same_network,
    count(*) FILTER (step = 3) AS other_source, count(*) FILTER (step = 4) AS no_activity
FROM closest GROUP BY ALL"""


def install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the install, registration and payment funnel by app and network."""
    return source_reports.compute_install_funnel(tables.events(spark, data_dir))


INSTALL_FUNNEL_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
registered AS (
    SELECT *, (
        SELECT min(event_time) FROM clean e WHERE {sql.null_safe_join_condition("e", "i", "app_id, device_id")}
            AND event_annotation = 'registration' AND event_time >= install_time) AS since
    FROM installs i),
paying AS (
    SELECT *, EXISTS (
        FROM clean e WHERE {sql.null_safe_join_condition("e", "r", "app_id, device_id")}
            AND event_annotation = 'payment' AND event_time >= since) AS pays
    FROM registered r)
SELECT app_id, network_id, count(*) AS install_count, count(since) AS registered_count,
    count(*) FILTER (pays) AS paying_count
FROM paying GROUP BY ALL"""


def reinstall_source_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network transitions between consecutive installs on the same device."""
    return installs.aggregate_reinstall_transitions(tables.events(spark, data_dir))


REINSTALL_SOURCE_MOVES_SQL = f"""
WITH {sql.CLEAN_CTE},
installs AS (
    SELECT app_id, device_id, event_time, max(network_id) AS network_id
    FROM clean WHERE is_install AND event_time <> 0 AND device_id IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT *, lag(network_id) OVER w AS from_network_id, event_time - lag(event_time) OVER w AS gap
    FROM installs WINDOW w AS (PARTITION BY app_id, device_id ORDER BY event_time))
SELECT app_id, from_network_id, network_id AS to_network_id, count(*) AS move_count,
    count(DISTINCT device_id) AS device_count, avg(gap) AS mean_gap_seconds
FROM moves WHERE gap IS NOT NULL GROUP BY ALL"""


def site_install_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a site's installs far exceed its hourly average for the prior week."""
    return source_reports.detect_site_install_spikes(tables.events(spark, data_dir))


SITE_INSTALL_SPIKES_SQL = f"""
WITH {sql.CLEAN_CTE},
hours AS (
    SELECT network_id, site_id, event_time // 3600 * 3600 AS hour_start,
        count(DISTINCT [app_id, device_id]) AS install_count
    FROM clean
    WHERE is_install AND event_time > 0 AND network_id IS NOT NULL AND site_id IS NOT NULL
    GROUP BY ALL),
compared AS (
    SELECT *, (
        SELECT CAST(COALESCE(sum(install_count), 0) AS BIGINT) FROM hours p
        WHERE {sql.null_safe_join_condition("p", "h", "network_id, site_id")}
            AND h.hour_start - p.hour_start BETWEEN 1 AND 168 * 3600) AS prior_count
    FROM hours h WHERE install_count >= 5)
SELECT * FROM compared WHERE 168 * install_count >= 10 * prior_count"""


def retention_by_install_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention rates by app and install date."""
    return cohorts.retention_by_install_day(tables.events(spark, data_dir))


RETENTION_BY_INSTALL_DAY_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT app_id, {sql.utc_date("install_time")} AS install_day, {_RATES},
    install_day + 4 <= {sql.LAST_DAY} AS mature
FROM outcomes GROUP BY app_id, install_day"""


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day retention curve for each app."""
    return cohorts.retention_curve(tables.events(spark, data_dir))


RETENTION_CURVE_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
days AS (
    SELECT app_id, device_id, CAST(n AS INT) AS day_no,
        bool_or(age > 86400 * n AND age <= 86400 * (n + 1)) AS returned
    FROM (SELECT *, unnest(range(1, 31)) AS n FROM returns)
    WHERE install_time + 86400 * (n + 1) <= epoch({sql.LAST_DAY} + 1) GROUP BY ALL)
SELECT app_id, day_no, count(*) AS eligible_count, count(*) FILTER (returned) AS returned_count,
    returned_count / eligible_count AS rate
FROM days GROUP BY app_id, day_no"""


def device_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of installed devices for each app."""
    return cohorts.survival_curve(tables.events(spark, data_dir))


DEVICE_SURVIVAL_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
lives AS (
    SELECT app_id, greatest(last_age, 0) AS life, CAST(life // 86400 AS INT) AS day_no,
        {sql.LAST_DAY} - {sql.utc_date("(install_time + life)")} > 7 AS churned
    FROM outcomes),
steps AS (
    SELECT app_id, day_no, (
            SELECT count(*) FROM lives o
            WHERE {sql.null_safe_join_condition("o", "l", "app_id")} AND o.day_no >= l.day_no) AS at_risk,
        count(*) AS churned_count
    FROM lives l WHERE churned GROUP BY app_id, day_no)
SELECT *,
    product(1 - churned_count / at_risk) OVER (PARTITION BY app_id ORDER BY day_no) AS survival
FROM steps"""


def first_day_event_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention past 72 hours for installs with and without each first-day event, per app."""
    return cohorts.first_day_event_retention(tables.events(spark, data_dir))


FIRST_DAY_EVENT_RETENTION_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
early AS (
    SELECT DISTINCT app_id, device_id, event_name, true AS did
    FROM returns WHERE age BETWEEN 0 AND 86400),
asked AS (
    SELECT o.*, n.event_name FROM outcomes o
    JOIN (SELECT DISTINCT app_id, event_name FROM early) n ON {sql.null_safe_join_condition("o", "n", "app_id")})
SELECT a.app_id, a.event_name, count(did) AS install_count,
    avg(ret_72h) FILTER (did) AS rate_with, avg(ret_72h) FILTER (did IS NULL) AS rate_without
FROM asked a LEFT JOIN early e ON {sql.null_safe_join_condition("a", "e", "app_id, device_id, event_name")}
GROUP BY ALL"""
