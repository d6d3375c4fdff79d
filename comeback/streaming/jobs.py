"""Streaming jobs. Each takes a streaming DataFrame as its first argument."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from comeback.operators import probes, result_lines
from comeback.operators.keyed import join_on_keys
from comeback.operators.lookups import DeviceLookup
from comeback.plans.incremental import IncrementalTracker
from comeback.schema import DAY_COLUMN, DEVICE_KEY, EVENT_FIELDS
from comeback.session import default_settings
from comeback.sources.landed_files import decode_files
from comeback.sources.versioned import MergeKey, CommitMarkers, VersionedTable
from comeback.streaming.runner import is_new_batch, start
from comeback.workspace import cached

# Spark's default state store is on-heap and would run out of memory as state grows with the log.
# A query keeps the settings it was started with.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_tracker_stream(
    log_df: DataFrame, tracker: IncrementalTracker, interval: str | None = None
) -> StreamingQuery:
    """Apply each batch to a retention or recurrence tracker. Replays are idempotent."""
    return start(log_df, tracker.table, tracker.apply, interval)


def ingest_landed_files(
    files_df: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Append the records of each incoming Avro file exactly once to a table partitioned by `d`."""
    events_df = decode_files(files_df)
    table.create(events_df.schema, partition_by=[DAY_COLUMN])
    return start(events_df, table, table.append, interval)


def deduplicate_event_stream(
    log_df: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each event to the table and drop later duplicates.

    `dropDuplicates` would shuffle all duplicates of an event to one task, whereas an aggregation
    combines them map-side. An event is new if its earliest and latest batch times are equal.
    Each task holds all of its distinct events for a batch, so process a large backlog in batches
    sized by `get_stateful_batch_bytes`, and await the query inside `small_tasks`.
    """
    new_events_df = (
        log_df.withColumn("batch_time", current_timestamp())
        .groupBy(*EVENT_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
    table.create(new_events_df.schema)
    with default_settings(log_df.sparkSession, _ROCKSDB_STATE_CONF):
        return start(new_events_df, table, table.append, interval)


def monitor_probes(
    log_df: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain match counts for all data-quality probes by event-time hour."""
    counts_df = probes.count_probe_matches_by_hour(log_df)
    # Totals never decrease, so the row with the highest count is the latest.
    table.create(counts_df.schema, key=MergeKey(["hour_start"], ["event_count"]))
    return start(counts_df, table, table.upsert, interval)


def monitor_devices(
    log_df: DataFrame,
    watchlist: DeviceLookup,
    table: VersionedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of matching events per lookup request and day partition.

    The table is the only state, so nothing is stored for devices outside the watchlist. Each
    batch's counts are added to the existing totals for the days it covers.
    """
    key = ["lookup_id", DAY_COLUMN]
    schema = StructType.fromDDL(f"lookup_id long, {DAY_COLUMN} date, event_count long")
    table.create(schema, key=MergeKey(key, ["event_count"]))

    def write_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        with cached(watchlist.daily_counts(batch_df)) as batch_counts_df:
            min_day, max_day = batch_counts_df.agg(
                F.min(DAY_COLUMN), F.max(DAY_COLUMN)
            ).first()
            existing_df = table.read().where(
                col(DAY_COLUMN).between(min_day, max_day) | col(DAY_COLUMN).isNull()
            )
            joined_df = join_on_keys(
                batch_counts_df, existing_df.toDF(*key, "earlier"), key, "left"
            )
            totals_df = joined_df.select(
                *key, col("event_count") + zeroifnull("earlier")
            )
            table.upsert(totals_df.sortWithinPartitions(DAY_COLUMN), marks)

    return start(log_df, table, write_batch, interval)


def upsert_latest_results(
    lines_df: DataFrame,
    table: VersionedTable,
    quarantine: VersionedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest result line per device and quarantine invalid lines.

    Rows keep their `run_day` and `line_id`, so a late-arriving run cannot overwrite newer results.
    """
    table.create(
        result_lines.parse_valid_lines(lines_df).schema,
        key=MergeKey(DEVICE_KEY, result_lines.LINE_ORDER),
    )
    quarantine.create(result_lines.get_invalid_lines(lines_df).schema)

    def write_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        if is_new_batch(quarantine, marks):
            quarantine.append(result_lines.get_invalid_lines(batch_df), marks)
        table.upsert(
            result_lines.get_latest_per_device(
                result_lines.parse_valid_lines(batch_df)
            ),
            marks,
        )

    return start(lines_df, table, write_batch, interval)
