"""Event recurrence, timeline and session queries."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import recurrence, timelines
from comeback.plans import text_runs
from comeback.plans.timelines import write_event_timeline
from comeback.queries import definitions as sql
from comeback.queries import tables
from comeback.workspace import new_scratch_path


def event_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recurrence mask per event key, write it as sorted text and read it back."""
    log_path = tables.path(data_dir, "attribution")
    return text_runs.recurrence_to_text(
        spark, log_path, new_scratch_path(spark, "recurrence")
    )


EVENT_RECURRENCE_SQL = (
    f"WITH {sql.RECURRENCE_CTES} SELECT {sql.EVENT_KEY}, mask FROM recurrence"
)


def recurrence_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an idempotent recurrence job on one day partition of raw Avro files."""
    input_path = tables.path(data_dir, "landed_files")
    runs_dir = new_scratch_path(spark, "runs")
    return text_runs.recurrence_run(spark, input_path, tables.RUN_FIRST_DAY, runs_dir)


def recurrence_range_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an idempotent recurrence job on eight day partitions of raw Avro files as one input."""
    input_path = tables.path(data_dir, "landed_files")
    runs_dir = new_scratch_path(spark, "runs")
    first_day = tables.RUN_FIRST_DAY
    last_day = tables.RUN_LAST_DAY
    return text_runs.recurrence_range_run(
        spark, input_path, first_day, last_day, runs_dir
    )


def sorted_recurrence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full recurrence result as numbered text lines, globally sorted by key."""
    return recurrence.to_numbered_lines(
        recurrence.event_recurrence(tables.events(spark, data_dir))
    )


SORTED_RECURRENCE_LINES_SQL = f"""
WITH {sql.RECURRENCE_CTES},
keyed AS (
    SELECT array_to_string([COALESCE(part, 'NULL') FOR part IN [{sql.EVENT_KEY}]], chr(9)) AS key, mask
    FROM recurrence)
SELECT row_number() OVER (ORDER BY key, mask) AS line_no, key || chr(9) || mask AS line_text
FROM keyed"""


def recurrence_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the eight recurrence masks per app and event name."""
    return recurrence.compute_mask_distribution(
        recurrence.event_recurrence(tables.events(spark, data_dir))
    )


RECURRENCE_BY_EVENT_SQL = f"""
WITH {sql.RECURRENCE_CTES}
SELECT app_id, event_name, mask, count(*) AS group_count,
    count(*) / sum(count(*)) OVER (PARTITION BY app_id, event_name) AS group_share
FROM recurrence GROUP BY app_id, event_name, mask"""


def time_since_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's age and age band relative to the first event with the same key."""
    return recurrence.add_time_since_first_event(tables.events(spark, data_dir))


TIME_SINCE_FIRST_EVENT_SQL = f"""
WITH {sql.RECURRENCE_CTES}
SELECT {sql.EVENT_KEY}, event_time, first_time, age AS age_seconds, {sql.BAND} AS band FROM aged"""


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the event times for each event key into an ascending array."""
    return write_event_timeline(
        tables.events(spark, data_dir), new_scratch_path(spark, "timeline")
    )


EVENT_TIMELINE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT {sql.EVENT_KEY}, min(event_time) AS first_time,
    COALESCE(list_sort(list(event_time) FILTER (event_time IS NOT NULL)), []) AS event_times
FROM clean GROUP BY ALL"""


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's non-install events, numbered in chronological order."""
    return timelines.build_activity_timeline(tables.events(spark, data_dir))


ACTIVITY_TIMELINE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT app_id, device_id,
    row_number() OVER (PARTITION BY app_id, device_id
        ORDER BY event_time, network_id NULLS FIRST, site_id NULLS FIRST) AS entry_no,
    event_time, network_id, site_id
FROM clean WHERE NOT is_install AND event_time IS NOT NULL"""


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events, splitting on inactivity gaps longer than 30 minutes."""
    return timelines.sessionize(tables.events(spark, data_dir))


DEVICE_SESSIONS_SQL = f"""
WITH {sql.CLEAN_CTE},
paused AS (
    SELECT *, event_time - lag(event_time) OVER (
        PARTITION BY app_id, device_id ORDER BY event_time) AS pause
    FROM clean WHERE device_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (
        PARTITION BY app_id, device_id ORDER BY event_time) AS session_no
    FROM paused)
SELECT app_id, device_id, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS event_count, bool_or(is_install) AS has_install
FROM numbered GROUP BY app_id, device_id, session_no"""
