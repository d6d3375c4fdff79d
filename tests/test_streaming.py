"""Test streaming jobs over multiple micro-batches, including failure recovery after a sink write."""

from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from comeback import cli
from comeback.operators.lookups import DeviceLookup
from comeback.plans.incremental import RecurrenceTracker, RetentionTracker
from comeback.queries import streams, tables
from comeback.schema import (
    EVENT_FIELDS,
    LANDED_FILE_SCHEMA,
    LOG_SCHEMA,
    RETENTION_SCHEMA,
)
from comeback.sources import tsv
from comeback.sources.day_folders import write_day_partitions
from comeback.sources.landed_files import decode_files
from comeback.sources.streams import stream_avro_log, stream_parquet
from comeback.sources.versioned import VersionedTable
from comeback.streaming import jobs, runner
from tests.builders import (
    DAY,
    HOUR,
    avro_file,
    day,
    make_event,
    make_df,
    make_install,
    write_landed_files,
    write_parquet,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import stop_at


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def batches(spark, odd_dir):
    """Return a function that streams a standard table in three micro-batches."""
    return lambda name: stream_parquet(
        spark, tables.path(odd_dir, name), tables.SCHEMAS[name], 1
    )


def run_with_restart(start_query, append: int = 2) -> StreamingQuery:
    """Fail the query after a batch is written but before Spark commits it, then restart."""
    with stop_at(VersionedTable, "append", call=append, after=True):
        start_query().awaitTermination()
    (query := start_query()).awaitTermination()
    return query


def test_retention(spark, batches, odd_dir, tmp_path):
    tracker = RetentionTracker(spark, str(tmp_path), retained_only=True)
    run_with_restart(
        lambda: jobs.start_tracker_stream(batches("attribution"), tracker), append=3
    )
    stored_df = VersionedTable(spark, str(tmp_path)).read().drop("install_time")
    assert_matches_sql(stored_df, streams.STREAM_INSTALL_RETENTION_SQL, odd_dir)


def test_recurrence(spark, batches, odd_dir, tmp_path):
    tracker = RecurrenceTracker(spark, str(tmp_path))
    run_with_restart(
        lambda: jobs.start_tracker_stream(batches("attribution"), tracker), append=4
    )
    assert_matches_sql(tracker.masks(), streams.STREAM_EVENT_RECURRENCE_SQL, odd_dir)


def test_probe_monitor(spark, batches, odd_dir, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    run_with_restart(lambda: jobs.monitor_probes(batches("attribution"), table))
    assert_matches_sql(table.read(), streams.STREAM_PROBE_MONITOR_SQL, odd_dir)


def test_deduplication(spark, batches, odd_dir, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    run_with_restart(
        lambda: jobs.deduplicate_event_stream(batches("attribution"), table)
    )
    assert_matches_sql(table.read(), streams.STREAM_DEDUP_EVENTS_SQL, odd_dir)


def test_deduplication_uses_rocksdb_and_leaves_session_conf_unchanged(
    spark, batches, tmp_path
):
    original_conf = spark.conf.getAll
    query = jobs.deduplicate_event_stream(
        batches("attribution"), VersionedTable(spark, str(tmp_path))
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_device_monitor(spark, batches, odd_dir, tmp_path, max_broadcast_bytes):
    table = VersionedTable(spark, str(tmp_path))
    watchlist = DeviceLookup(
        tables.read(spark, odd_dir, "device_lookups"), max_broadcast_bytes
    )
    query = run_with_restart(
        lambda: jobs.monitor_devices(batches("attribution"), watchlist, table)
    )
    assert query.lastProgress.stateOperators == []
    assert_matches_sql(table.read(), streams.STREAM_DEVICE_WATCH_SQL, odd_dir)


def test_files_are_ingested_exactly_once_including_late_arrivals(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "events"))
    landing_dir = tmp_path / "landing"

    def write_input_file(file_id, day_offset, content):
        row = (file_id, day(day_offset), "00", content)
        write_parquet(landing_dir / f"{file_id}.parquet", [row], LANDED_FILE_SCHEMA)

    def start_query():
        files_df = stream_parquet(
            spark, str(landing_dir), LANDED_FILE_SCHEMA, files_per_batch=1
        )
        return jobs.ingest_landed_files(files_df, table)

    content = avro_file([make_event(0), make_event(0)])
    write_input_file(1, 5, content)
    write_input_file(2, 5, b"not a container")
    write_input_file(3, 6, content)
    run_with_restart(start_query, append=1)
    write_input_file(4, 0, content)
    start_query().awaitTermination()
    counts_df = table.read().groupBy("file_id", "d").count()
    assert_same_rows(counts_df, [(1, day(5), 2), (3, day(6), 2), (4, day(0), 2)])


def test_streams_avro_partitions_from_initially_empty_directory(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "events"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    log_df = stream_avro_log(spark, str(landing_dir))
    table.create(log_df.schema)
    query = runner.start(log_df, table, table.append, "100 milliseconds")
    legacy_avro = avro_file(
        [make_event(DAY)], fields=[name for name in EVENT_FIELDS if name != "site_id"]
    )
    current_avro = avro_file([make_event(0)])
    staged_files = [
        (1, day(0), "00", current_avro),
        (2, day(1), "00", legacy_avro),
        (3, day(1), "01", b"?"),
    ]
    try:
        for partition_dir in Path(
            write_landed_files(tmp_path / "staged", staged_files)
        ).iterdir():
            partition_dir.rename(landing_dir / partition_dir.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        table.read(), make_df(spark, [make_event(0), make_event(DAY, site_id=None)])
    )


def test_late_events_update_results_of_earlier_batches(spark, tmp_path):
    retention = RetentionTracker(spark, str(tmp_path / "retention"), retained_only=True)
    recurrence = RecurrenceTracker(spark, str(tmp_path / "recurrence"))

    def process_batch(name, *rows):
        write_parquet(tmp_path / "log" / f"{name}.parquet", rows)
        log_df = stream_parquet(spark, str(tmp_path / "log"), LOG_SCHEMA)
        for tracker in (retention, recurrence):
            jobs.start_tracker_stream(log_df, tracker).awaitTermination()
        reopened_tables = (
            VersionedTable(spark, t.table.path) for t in (retention, recurrence)
        )
        retention_df, recurrence_df = (table.read() for table in reopened_tables)
        (open_event_row,) = recurrence_df.where("event_annotation IS NULL").collect()
        return [row[-3:] for row in retention_df.collect()], open_event_row.mask

    assert process_batch("returns", make_event(30 * HOUR), make_event(60 * HOUR)) == (
        [],
        4,
    )
    assert process_batch("install", make_install(0), make_event(10 * HOUR)) == (
        [(1, 1, 0)],
        2,
    )
    assert process_batch("reinstall", make_install(70 * HOUR)) == ([], 2)


COMMANDS = {
    "stream-recurrence parquet {attribution} {out}": streams.STREAM_EVENT_RECURRENCE_SQL,
    "stream-probes parquet {attribution} {out}": streams.STREAM_PROBE_MONITOR_SQL,
    "stream-dedup parquet {attribution} {out}": streams.STREAM_DEDUP_EVENTS_SQL,
    "stream-watch parquet {attribution} {device_lookups} {out}": streams.STREAM_DEVICE_WATCH_SQL,
    "stream-lines {result_lines} {out} {out}_quarantine": streams.STREAM_EXPORT_UPSERT_SQL,
    "stream-files {landed_files} {out}": None,
}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_cli_command_populates_output_table(spark, small_dir, tmp_path, command):
    paths = {name: tables.path(small_dir, name) for name in tables.SCHEMAS}
    cli.main([arg.format(out=tmp_path / "table", **paths) for arg in command.split()])
    stored_df = (
        VersionedTable(spark, str(tmp_path / "table"))
        .read()
        .drop("first_time", "line_id")
    )
    if COMMANDS[command]:
        assert_matches_sql(stored_df, COMMANDS[command], small_dir)
    else:
        assert_same_rows(
            stored_df, decode_files(tables.read(spark, small_dir, "landed_files"))
        )


def test_streaming_and_batch_jobs_update_same_retention_table(spark, odd_dir, tmp_path):
    stream_dir, table_path, tsv_path = (
        str(tmp_path / name) for name in ("log", "table", "text")
    )
    write_day_partitions(
        tables.read_event_log(spark, odd_dir).where("d <= '2014-05-23'"), stream_dir
    )
    cli.main(["stream-retention", "parquet", stream_dir, table_path])
    log_path = tables.path(odd_dir, "attribution")
    cli.main(["update-retention", log_path, "2014-05-22", "2014-05-31", table_path])
    cli.main(["dump-retention", table_path, tsv_path])
    retained_df = tsv.read_tsv(spark, tsv_path, RETENTION_SCHEMA)
    assert_matches_sql(retained_df, streams.STREAM_INSTALL_RETENTION_SQL, odd_dir)
