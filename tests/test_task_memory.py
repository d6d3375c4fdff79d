"""Test that a larger event log increases the number of tasks rather than per-task memory."""

import pytest

from comeback import session
from comeback.queries.catalogue import QUERIES


def test_probe_named_table_task_memory_is_bounded(memory_growth):
    assert memory_growth(QUERIES["probe_named_table"]) < 1.5


def test_probe_missing_device_task_memory_is_bounded(memory_growth):
    assert memory_growth(QUERIES["probe_missing_device"]) < 1.5


def test_normalize_events_task_memory_is_bounded(memory_growth):
    assert memory_growth(QUERIES["normalize_events"]) < 1.5


def test_stream_dedup_events_task_memory_is_bounded(memory_growth):
    assert memory_growth(QUERIES["stream_dedup_events"]) < 1.5


def test_dedup_event_log_task_memory_is_bounded(memory_growth):
    assert memory_growth(QUERIES["dedup_event_log"]) < 1.5


def test_small_tasks_keeps_stricter_settings_and_restores_conf_on_error(
    spark, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), session.small_tasks(
        spark, 50 * session.TASK_INPUT_BYTES
    ):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_retention_backfill_task_memory_is_bounded(memory_growth):
    assert memory_growth(QUERIES["retention_backfill"]) < 1.5
