"""Test that event timelines preserve every timestamp, whether or not the device is a hot key."""

import pytest

from comeback.operators.keyed import HOT_KEY_ROWS
from comeback.operators.timelines import event_timeline
from comeback.queries.catalogue import QUERIES
from comeback.queries.recurrence import EVENT_TIMELINE_SQL
from tests.builders import DAY, make_normalized_df, make_event, write_parquet
from tests.compare import assert_matches_sql, get_physical_plan
from tests.usage import recorded

# Synthetic events with null and empty keys, duplicates, and unusual or invalid timestamps.
EDGE_CASE_EVENTS = [
    *(
        make_event(offset, ios_ifa=None)
        for offset in (3 * DAY, 5, 5, None, DAY, DAY - 1)
    ),
    *(
        make_event(0, ios_ifa="NULL", timestamp=text)
        for text in ("0", "-86401", "+7", "soon", "")
    ),
    make_event(None, ios_ifa=None, event_name="untimed"),
    make_event(1, ios_ifa=None, event_name="", network_id=None),
    make_event(2, ios_ifa=None, app_id=None),
    make_event(3, ios_ifa="app", app_id=None),
    make_event(4, ios_ifa=""),
    make_event(DAY),
    make_event(0),
]
HEAVY_KEY_EVENTS = [
    make_event(n * 7_919 % (5 * DAY), ios_ifa=None) for n in range(3 * HOT_KEY_ROWS)
]


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_EVENTS, EDGE_CASE_EVENTS + HEAVY_KEY_EVENTS],
    ids=["empty", "light", "heavy"],
)
def test_timeline_matches_reference_sql_on_edge_cases(spark, tmp_path, rows):
    write_parquet(tmp_path / "attribution.parquet", rows)
    timeline_df = QUERIES["event_timeline"](spark, str(tmp_path))
    assert_matches_sql(timeline_df, EVENT_TIMELINE_SQL, str(tmp_path))


def test_unskewed_input_uses_partial_aggregation_and_single_shuffle(spark):
    plan = get_physical_plan(
        event_timeline(make_normalized_df(spark, EDGE_CASE_EVENTS))
    )
    assert plan.count("Exchange") == 1
    assert "partial_collect_list" in plan.partition("Exchange")[2]


def test_hot_key_events_are_sorted_per_day(spark):
    plan = get_physical_plan(
        event_timeline(make_normalized_df(spark, EDGE_CASE_EVENTS + HEAVY_KEY_EVENTS))
    )
    assert "collect_list(event_times" in plan


def test_shuffle_rows_per_task_stay_bounded_as_log_grows(
    spark, growing_dirs, settings, monkeypatch
):
    # Lower the per-task input size so that even the smaller log reaches the limit.
    monkeypatch.setattr("comeback.session.TASK_INPUT_BYTES", 2**19)
    settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    def measure_max_shuffle_rows(data_dir: str) -> tuple[int, int]:
        with recorded(spark) as metrics:
            QUERIES["event_timeline"](spark, data_dir).write.format("noop").mode(
                "append"
            ).save()
        return max(metrics.rows_sent), max(metrics.rows_fetched)

    for small_log_max, large_log_max in zip(
        *map(measure_max_shuffle_rows, growing_dirs)
    ):
        assert large_log_max < 2 * small_log_max
