"""Tests that RecurrenceTracker loads its backlog efficiently and applies later batches incrementally."""

import pytest
from pyspark.sql.functions import lit

from comeback.operators.recurrence import kind_spans
from comeback.plans.incremental import NUM_BUCKETS_CONF_KEY, RecurrenceTracker
from comeback.queries import streams, tables
from comeback.sources import files
from comeback.sources.versioned import VersionedTable
from comeback.streaming import jobs
from tests.builders import DAY, HOUR, make_event, make_df, write_parquet
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import stop_at
from tests.usage import recorded

# Synthetic events with null and empty keys, duplicates, and unusual or invalid timestamps.
EDGE_CASE_EVENTS = [
    *(make_event(offset, ios_ifa=None) for offset in (0, 0, None, DAY, 2 * DAY + 1)),
    make_event(4 * DAY, ios_ifa="NULL"),
    *(
        make_event(0, ios_ifa="", timestamp=raw_timestamp)
        for raw_timestamp in ("0", "-86401", "soon", "")
    ),
    make_event(None, event_name="untimed"),
    make_event(0, app_id=None, network_id="net"),
    make_event(30 * HOUR, app_id="net", network_id=None),
]
DEVICE_IDS = [f"phone{n}" for n in range(100)]


def make_device_events(spark, *hour_offsets):
    return make_df(
        spark,
        [
            make_event(n * HOUR, ios_ifa=device_id)
            for device_id in DEVICE_IDS
            for n in hour_offsets
        ],
    )


def assert_all_masks(tracker, expected_mask):
    assert_same_rows(
        tracker.masks().select("device_id", "mask"),
        [(device_id, expected_mask) for device_id in DEVICE_IDS],
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_EVENTS], ids=["empty", "odd"])
def test_edge_case_groups_and_masks_match_reference_sql(spark, tmp_path, rows):
    write_parquet(tmp_path / "attribution.parquet", rows)
    masks_df = streams.stream_event_recurrence(spark, str(tmp_path))
    assert_matches_sql(masks_df, streams.STREAM_EVENT_RECURRENCE_SQL, str(tmp_path))


def test_backlog_spans_are_shuffled_only_twice(spark, small_dir):
    with recorded(spark) as metrics:
        streams.stream_event_recurrence(spark, small_dir)
    assert (
        sum(metrics.rows_fetched)
        < 2.5 * kind_spans(tables.events(spark, small_dir)).count()
    )


def test_backlog_task_count_scales_with_input_size(
    spark, small_dir, settings, monkeypatch
):
    input_bytes = files.input_bytes(tables.read_event_log(spark, small_dir))
    monkeypatch.setattr("comeback.session.TASK_INPUT_BYTES", input_bytes // 19)
    settings({"spark.sql.shuffle.partitions": "2", NUM_BUCKETS_CONF_KEY: "4"})
    assert len(streams.stream_event_recurrence(spark, small_dir).inputFiles()) == 20


def test_ingests_stream_of_unknown_size(spark, tmp_path):
    rate_df = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=2)
    columns = {name: lit(value).cast("string") for name, value in make_event(0).items()}
    log_df = rate_df.withColumns(
        columns | {"timestamp": (rate_df.value * 30 * HOUR).cast("string")}
    )
    tracker = RecurrenceTracker(spark, str(tmp_path))
    jobs.start_tracker_stream(log_df, tracker).awaitTermination()
    assert_same_rows(tracker.masks().select("mask"), [(4,)])


def test_late_batch_merges_with_bucketed_backlog(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "7", NUM_BUCKETS_CONF_KEY: "3"})
    tracker = RecurrenceTracker(spark, str(tmp_path))
    tracker.apply(make_device_events(spark, 30, 60))
    assert len(list(tmp_path.glob("spans/data/*/bucket=*/*.parquet"))) <= 9
    assert_all_masks(tracker, 4)
    tracker.apply(make_device_events(spark, 10))
    assert_all_masks(tracker, 2)


def test_backlog_recovers_from_failure_between_span_and_mask_writes(spark, tmp_path):
    tracker = RecurrenceTracker(spark, str(tmp_path))
    with stop_at(VersionedTable, "append", call=1, after=True):
        tracker.apply(make_device_events(spark, 0, 30))
    tracker.apply(make_device_events(spark, 0, 30))
    assert_all_masks(tracker, 4)
