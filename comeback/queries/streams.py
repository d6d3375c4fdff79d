"""Streaming queries that each run until their entire input table has been processed."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.lookups import DeviceLookup
from comeback.plans.incremental import RecurrenceTracker, RetentionTracker
from comeback.queries import definitions as sql
from comeback.queries import tables
from comeback.queries.recurrence import EVENT_RECURRENCE_SQL
from comeback.queries.retention import INSTALL_RETENTION_SQL
from comeback.session import get_stateful_batch_bytes, small_tasks
from comeback.sources.versioned import VersionedTable
from comeback.streaming import jobs
from comeback.workspace import new_scratch_path


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw Avro files into an event table as they land."""
    table = VersionedTable(spark, new_scratch_path(spark, "events"))
    file_stream = tables.read_stream(spark, data_dir, "landed_files")
    jobs.ingest_landed_files(file_stream, table).awaitTermination()
    return table.read()


def stream_install_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute install retention incrementally from the event stream."""
    tracker = RetentionTracker(
        spark, new_scratch_path(spark, "tracker"), retained_only=True
    )
    jobs.start_tracker_stream(
        tables.read_stream(spark, data_dir, "attribution"), tracker
    ).awaitTermination()
    return tracker.retained()


STREAM_INSTALL_RETENTION_SQL = INSTALL_RETENTION_SQL


def stream_event_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recurrence bitmasks incrementally from the event stream."""
    tracker = RecurrenceTracker(spark, new_scratch_path(spark, "tracker"))
    jobs.start_tracker_stream(
        tables.read_stream(spark, data_dir, "attribution"), tracker
    ).awaitTermination()
    return tracker.masks()


STREAM_EVENT_RECURRENCE_SQL = EVENT_RECURRENCE_SQL


def stream_probe_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality probe matches in the event stream by event hour."""
    table = VersionedTable(spark, new_scratch_path(spark, "counts"))
    jobs.monitor_probes(
        tables.read_stream(spark, data_dir, "attribution"), table
    ).awaitTermination()
    return table.read()


STREAM_PROBE_MONITOR_SQL = f"""
SELECT CAST(floor({sql.EVENT_TIME} / 3600) AS BIGINT) * 3600 AS hour_start, {sql.PROBE_COUNTS}
FROM attribution GROUP BY ALL"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream."""
    table = VersionedTable(spark, new_scratch_path(spark, "events"))
    event_stream = tables.read_stream(
        spark, data_dir, "attribution", get_stateful_batch_bytes(spark)
    )
    with small_tasks(spark):
        jobs.deduplicate_event_stream(event_stream, table).awaitTermination()
    return table.read()


STREAM_DEDUP_EVENTS_SQL = f"SELECT DISTINCT {sql.EVENT_FIELDS} FROM attribution"


def stream_device_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily organic event counts for watchlist devices from the event stream."""
    table = VersionedTable(spark, new_scratch_path(spark, "counts"))
    watchlist = DeviceLookup(tables.read(spark, data_dir, "device_lookups"))
    event_stream = tables.read_stream(spark, data_dir, "attribution")
    jobs.monitor_devices(event_stream, watchlist, table).awaitTermination()
    return table.read()


STREAM_DEVICE_WATCH_SQL = f"""
SELECT lookup_id, d, count(*) AS event_count
FROM device_lookups r JOIN attribution e ON {sql.LOOKUP_JOIN_CONDITION} GROUP BY ALL"""


def stream_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest result for each device from the stream of result lines."""
    export_dir = new_scratch_path(spark, "export")
    table = VersionedTable(spark, f"{export_dir}/table")
    quarantine = VersionedTable(spark, f"{export_dir}/quarantine")
    line_stream = tables.read_stream(spark, data_dir, "result_lines")
    jobs.upsert_latest_results(line_stream, table, quarantine).awaitTermination()
    return table.read().drop("line_id")


STREAM_EXPORT_UPSERT_SQL = f"""
WITH {sql.RESULT_LINE_CTES} SELECT {sql.RETENTION_FIELDS}, run_day FROM valid QUALIFY {sql.IS_LATEST_LINE}"""
