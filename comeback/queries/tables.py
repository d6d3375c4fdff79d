"""Readers for the standard tables, each a Parquet file or folder at `<data_dir>/<name>.parquet`."""

from datetime import date
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from comeback import schema
from comeback.operators.normalize import normalize_events
from comeback.plans.ingest import publish_event_table
from comeback.sources import catalog, files
from comeback.sources.streams import MAX_BATCH_BYTES, stream_parquet
from comeback.workspace import new_scratch_path

SCHEMAS = {
    "attribution": schema.LOG_SCHEMA,
    "landed_files": schema.LANDED_FILE_SCHEMA,
    "fact_user_retention": schema.FACT_SCHEMA,
    "result_lines": schema.RESULT_LINE_SCHEMA,
    "device_lookups": schema.LOOKUP_SCHEMA,
}

# Date range of the standard retention run (inclusive).
RUN_FIRST_DAY = date(2014, 5, 20)
RUN_LAST_DAY = date(2014, 5, 27)

# A table is registered before its partitions, so other threads must wait until it is complete.
_PUBLISH_LOCK = Lock()


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    return stream_parquet(
        spark, path(data_dir, name), SCHEMAS[name], batch_bytes=batch_bytes
    )


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return read(spark, data_dir, "attribution")


def get_or_create_event_table(spark: SparkSession, data_dir: str) -> str:
    """Return the name of the full log's day-partitioned table, creating it if missing or expired.

    The name is derived from the log's path, size and modification time, so a modified log gets a
    new table.
    """
    log_path = path(data_dir, "attribution")
    fingerprint = (
        log_path,
        files.total_bytes(spark, log_path),
        files.modification_time(spark, log_path),
    )
    table_name = f"attribution_{sha256(repr(fingerprint).encode()).hexdigest()[:16]}"
    with _PUBLISH_LOCK:
        location = catalog.get_table_location(spark, table_name) or new_scratch_path(
            spark, "events"
        )
        if not files.exists(spark, location):
            publish_event_table(spark, log_path, table_name, location)
    return table_name


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the event log."""
    return normalize_events(read_event_log(spark, data_dir))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's retention fact table."""
    return read(spark, data_dir, "fact_user_retention")
