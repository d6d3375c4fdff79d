"""Command-line entry points that run the streaming jobs from source paths to target paths.

Each returns after processing the available data, or runs until stopped if `interval` is set.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.lookups import DeviceLookup
from comeback.plans.incremental import RecurrenceTracker, RetentionTracker
from comeback.schema import LANDED_FILE_SCHEMA, LOG_SCHEMA, RESULT_LINE_SCHEMA
from comeback.session import get_stateful_batch_bytes, small_tasks
from comeback.sources.streams import stream_avro_log, stream_parquet
from comeback.sources.versioned import VersionedTable
from comeback.streaming import jobs

# A stream may start on an empty directory, so its format must be specified explicitly.
LOG_STREAM_READERS = {
    "parquet": partial(stream_parquet, schema=LOG_SCHEMA),
    "avro": stream_avro_log,
}


def retention(
    spark: SparkSession,
    log_format: str,
    log_path: str,
    target: str,
    interval: str | None = None,
) -> None:
    """Incrementally update install retention from new log files."""
    log_df = LOG_STREAM_READERS[log_format](spark, log_path)
    tracker = RetentionTracker(spark, target, retained_only=True)
    jobs.start_tracker_stream(log_df, tracker, interval).awaitTermination()


def recurrence(
    spark: SparkSession,
    log_format: str,
    log_path: str,
    target: str,
    interval: str | None = None,
) -> None:
    """Incrementally update recurrence masks from new log files."""
    log_df = LOG_STREAM_READERS[log_format](spark, log_path)
    jobs.start_tracker_stream(
        log_df, RecurrenceTracker(spark, target), interval
    ).awaitTermination()


def probes(
    spark: SparkSession,
    log_format: str,
    log_path: str,
    target: str,
    interval: str | None = None,
) -> None:
    """Incrementally update hourly probe counts from new log files."""
    log_df = LOG_STREAM_READERS[log_format](spark, log_path)
    jobs.monitor_probes(
        log_df, VersionedTable(spark, target), interval
    ).awaitTermination()


def dedup(
    spark: SparkSession,
    log_format: str,
    log_path: str,
    target: str,
    interval: str | None = None,
) -> None:
    """Append events from new log files, deduplicating across batches."""
    log_df = LOG_STREAM_READERS[log_format](
        spark, log_path, batch_bytes=get_stateful_batch_bytes(spark)
    )
    with small_tasks(spark):
        jobs.deduplicate_event_stream(
            log_df, VersionedTable(spark, target), interval
        ).awaitTermination()


def watch(
    log_format: str,
    log_path: str,
    requests: DataFrame,
    target: str,
    interval: str | None = None,
) -> None:
    """Incrementally update the requested devices' daily event counts from new log files."""
    spark = requests.sparkSession
    log_df = LOG_STREAM_READERS[log_format](spark, log_path)
    table = VersionedTable(spark, target)
    jobs.monitor_devices(
        log_df, DeviceLookup(requests), table, interval
    ).awaitTermination()


def landed_files(
    spark: SparkSession, files_path: str, target: str, interval: str | None = None
) -> None:
    """Decode new Avro files stored as Parquet rows and append their records to an event table."""
    files_df = stream_parquet(spark, files_path, LANDED_FILE_SCHEMA)
    jobs.ingest_landed_files(
        files_df, VersionedTable(spark, target), interval
    ).awaitTermination()


def result_lines(
    spark: SparkSession,
    lines_path: str,
    target: str,
    quarantine: str,
    interval: str | None = None,
) -> None:
    """Upsert the latest result per device from new result lines."""
    lines_df = stream_parquet(spark, lines_path, RESULT_LINE_SCHEMA)
    table = VersionedTable(spark, target)
    quarantine_table = VersionedTable(spark, quarantine)
    jobs.upsert_latest_results(
        lines_df, table, quarantine_table, interval
    ).awaitTermination()
