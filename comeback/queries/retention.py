"""Per-device install retention queries: the main job, its variants and execution modes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import installs, retention
from comeback.plans import text_runs
from comeback.plans.incremental import RetentionTracker
from comeback.queries import definitions as sql
from comeback.queries import tables
from comeback.queries.tables import RUN_FIRST_DAY, RUN_LAST_DAY
from comeback.sources.day_folders import DayRange
from comeback.workspace import new_scratch_path

COHORT_DAY = date(2014, 5, 22)
DELIVERIES = (
    DayRange(date.min, RUN_FIRST_DAY - timedelta(1)),
    DayRange(RUN_FIRST_DAY, RUN_LAST_DAY),
    DayRange(RUN_LAST_DAY + timedelta(1), date.max),
)


def install_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retained devices as sorted text and read the result back."""
    log_path = tables.path(data_dir, "attribution")
    return text_runs.retention_to_text(
        spark, log_path, new_scratch_path(spark, "retention")
    )


INSTALL_RETENTION_SQL = f"""
WITH {sql.ATTRIBUTION_CTES} SELECT {sql.RETENTION_FIELDS} FROM outcomes WHERE mask > 0"""


def install_retention_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained devices with the three retention flags packed into a bitmask."""
    return retention.flags_to_mask(
        retention.install_retention(tables.events(spark, data_dir))
    )


INSTALL_RETENTION_MASK_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT app_id, device_id, network_id, site_id, mask FROM outcomes WHERE mask > 0"""


def install_cohort_retention(
    spark: SparkSession, data_dir: str, day: date = COHORT_DAY
) -> DataFrame:
    """Compute retention for installs on or before the cohort day."""
    return retention.install_retention(tables.events(spark, data_dir), cohort_day=day)


INSTALL_COHORT_RETENTION_SQL = f"""
WITH {sql.CLEAN_CTE},
seen AS (
    SELECT 0 AS scope, * FROM clean
    WHERE NOT is_install OR {sql.utc_date("event_time")} <= DATE '{COHORT_DAY}'),
{sql.SCOPED_ATTRIBUTION_CTES}
SELECT {sql.RETENTION_FIELDS} FROM outcomes WHERE mask > 0"""


def first_install_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention flags for each identified device's first install, retained or not."""
    return retention.install_retention(
        tables.events(spark, data_dir),
        which="earliest",
        retained_only=False,
        drop_anonymous=True,
    )


FIRST_INSTALL_RETENTION_SQL = f"""
WITH {sql.CLEAN_CTE},
installs AS (
    FROM clean WHERE is_install AND event_time <> 0 AND device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, device_id
        ORDER BY event_time, network_id NULLS FIRST, site_id NULLS FIRST) = 1),
returns AS (
    SELECT i.*, e.event_time - i.event_time AS age
    FROM installs i LEFT JOIN (FROM clean WHERE NOT is_install) e
        ON {sql.null_safe_join_condition("i", "e", "app_id, device_id, network_id, site_id")})
SELECT app_id, device_id, network_id, site_id, {sql.FLAGS} FROM returns GROUP BY ALL"""


def retention_per_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention flags per install; each reinstall starts a new retention window."""
    return retention.compute_retention_per_install(tables.events(spark, data_dir))


RETENTION_PER_INSTALL_SQL = f"""
WITH {sql.CLEAN_CTE},
installs AS (
    SELECT *, lead(event_time) OVER (PARTITION BY app_id, device_id ORDER BY event_time) AS until
    FROM (
        FROM clean WHERE is_install AND event_time <> 0
        QUALIFY row_number() OVER (PARTITION BY app_id, device_id, event_time
            ORDER BY network_id DESC NULLS LAST, site_id DESC NULLS LAST) = 1)),
returns AS (
    SELECT i.*,
        CASE WHEN until IS NULL OR e.event_time < until THEN e.event_time - i.event_time END AS age
    FROM installs i LEFT JOIN (FROM clean WHERE NOT is_install) e
        ON {sql.null_safe_join_condition("i", "e", "app_id, device_id, network_id, site_id")})
SELECT app_id, device_id, event_time AS install_time, network_id, site_id, {sql.FLAGS}
FROM returns GROUP BY ALL"""


def retention_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained devices with all eight fact table columns, including `user_id_type`."""
    return retention.build_retention_facts(tables.read_event_log(spark, data_dir))


RETENTION_FACTS_SQL = f"""
WITH {sql.ATTRIBUTION_CTES},
typed AS (
    SELECT {sql.CLEAN_COLUMNS},
        CASE WHEN device_id IS NOT NULL
            THEN list_position([ios_ifa, android_id, open_udid], device_id) END AS choice
    FROM attribution)
SELECT {sql.RETENTION_FIELDS}, ['ios_ifa', 'android_id', 'open_udid'][(
        SELECT min(choice) FROM typed e WHERE is_install AND event_time = install_time
            AND {sql.null_safe_join_condition("e", "o", "app_id, device_id, network_id, site_id")})] AS user_id_type
FROM outcomes o WHERE mask > 0"""


def retention_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard retention job on raw Avro files and write the result as text."""
    input_path = tables.path(data_dir, "landed_files")
    runs_dir = new_scratch_path(spark, "runs")
    return text_runs.retention_run(
        spark, input_path, RUN_FIRST_DAY, RUN_LAST_DAY, runs_dir
    )


def cohort_mask_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard job on raw Avro files, writing bitmasks for installs up to `COHORT_DAY`."""
    input_path = tables.path(data_dir, "landed_files")
    runs_dir = new_scratch_path(spark, "runs")
    return text_runs.retention_run(
        spark,
        input_path,
        RUN_FIRST_DAY,
        RUN_LAST_DAY,
        runs_dir,
        cohort_day=COHORT_DAY,
        form="mask",
    )


# SQL cannot decode the Avro files, so this query expects their decoded events in `attribution`.
COHORT_MASKS_SQL = f"""
SELECT app_id, device_id, network_id, site_id, {sql.MASK} AS mask
FROM ({INSTALL_COHORT_RETENTION_SQL})"""


def retention_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the eight-day retention job for every log day, writing one text folder per run."""
    log_path = tables.path(data_dir, "attribution")
    return text_runs.backfill_retention(
        spark, log_path, new_scratch_path(spark, "runs")
    )


RETENTION_BACKFILL_SQL = f"""
WITH {sql.CLEAN_CTE},
seen AS (
    SELECT scope, clean.*
    FROM (SELECT DISTINCT d AS scope FROM clean) JOIN clean ON d BETWEEN scope AND scope + 7),
{sql.SCOPED_ATTRIBUTION_CTES}
SELECT scope AS run_day, {sql.RETENTION_FIELDS} FROM outcomes WHERE mask > 0"""


def retention_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log in three incremental batches and return the stored retention table."""
    tracker = RetentionTracker(spark, new_scratch_path(spark, "tracker"))
    tracker.catch_up(tables.path(data_dir, "attribution"), DELIVERIES)
    return tracker.installs()


RETENTION_INCREMENTAL_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT app_id, device_id, install_time, network_id, site_id, ret_24h, ret_48h, ret_72h
FROM outcomes"""


def late_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose retention would change in a rerun that includes late-arriving events."""
    return retention.compute_late_event_impact(tables.events(spark, data_dir))


LATE_ROW_IMPACT_SQL = f"""
WITH {sql.CLEAN_CTE},
seen AS (
    SELECT 'full' AS scope, * FROM clean
    UNION ALL SELECT 'on_time', * FROM clean WHERE d <= {sql.utc_date("event_time")}),
{sql.SCOPED_ATTRIBUTION_CTES}
SELECT app_id, device_id, max(mask) FILTER (scope = 'on_time') AS on_time_mask,
    max(mask) FILTER (scope = 'full') AS full_mask
FROM outcomes GROUP BY ALL HAVING on_time_mask IS DISTINCT FROM full_mask"""


def pick_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's credited install and its number of candidate installs."""
    return installs.select_credited_installs_with_counts(tables.events(spark, data_dir))


PICK_INSTALL_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT i.* EXCLUDE (scope),
    count(DISTINCT (e.event_time, e.network_id, e.site_id)) AS candidate_count
FROM installs i JOIN clean e ON {sql.null_safe_join_condition("i", "e", "app_id, device_id")}
WHERE e.is_install AND e.event_time <> 0 GROUP BY ALL"""


def activity_with_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join activity to each device's install, adding the retention band and `same_source` flag."""
    return installs.activity_with_install(tables.events(spark, data_dir))


ACTIVITY_WITH_INSTALL_SQL = f"""
WITH {sql.ACTIVITY_CTES}
SELECT app_id, device_id, event_name, event_time, install_time, install_network_id, install_site_id,
    network_id IS NOT DISTINCT FROM install_network_id
        AND site_id IS NOT DISTINCT FROM install_site_id AS same_source,
    {sql.BAND} AS band
FROM activity"""


def devices_without_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active devices with no valid install, flagging those present in the fact table."""
    events = tables.events(spark, data_dir)
    facts = tables.read_facts(spark, data_dir)
    return installs.find_devices_without_install(events, facts)


DEVICES_WITHOUT_INSTALL_SQL = f"""
WITH {sql.CLEAN_CTE},
devices AS (
    SELECT app_id, device_id, count(*) AS event_count, min(d) AS first_day, max(d) AS last_day
    FROM clean GROUP BY ALL HAVING count(*) FILTER (is_install AND event_time <> 0) = 0)
SELECT *, EXISTS (
    FROM (SELECT {sql.NULL_PARSED_COLUMNS} FROM fact_user_retention) f
    WHERE {sql.null_safe_join_condition("f", "devices", "app_id, device_id")}) AS in_warehouse
FROM devices"""
