"""Tests for retention and recurrence, covering hand-computed cases and invariants."""

import pytest
from pyspark.sql.functions import col

from comeback.operators.recurrence import event_recurrence
from comeback.operators.retention import (
    install_retention,
    compute_retention_per_install,
)
from comeback.operators.timelines import sessionize
from comeback.queries import tables
from tests.builders import (
    DAY,
    HOUR,
    START_EPOCH_SECONDS,
    START_DAY,
    make_normalized_df,
    make_event,
    make_install,
)
from tests.compare import assert_same_rows

ORGANIC = {"network_id": None, "site_id": None}
OTHER_NETWORK = {"network_id": "other"}

# Each case pairs a device's events with its expected network, site and flags (None if no install).
RETENTION_CASES = {
    "install only": ([make_install(0)], ("net", "site", 0, 0, 0)),
    "exactly 24 hours": ([make_install(0), make_event(DAY)], ("net", "site", 0, 0, 0)),
    "just after 24 hours": (
        [make_install(0), make_event(DAY + 1)],
        ("net", "site", 1, 0, 0),
    ),
    "exactly 48 hours": (
        [make_install(0), make_event(2 * DAY)],
        ("net", "site", 1, 0, 0),
    ),
    "just after 48 hours": (
        [make_install(0), make_event(2 * DAY + 1)],
        ("net", "site", 0, 1, 0),
    ),
    "exactly 72 hours": (
        [make_install(0), make_event(3 * DAY)],
        ("net", "site", 0, 1, 0),
    ),
    "just after 72 hours": (
        [make_install(0), make_event(3 * DAY + 1)],
        ("net", "site", 0, 0, 1),
    ),
    "all bands": (
        [
            make_install(0),
            make_event(25 * HOUR),
            make_event(50 * HOUR, "open"),
            make_event(30 * DAY),
        ],
        ("net", "site", 1, 1, 1),
    ),
    "one calendar day in two bands": (
        [
            make_install(12 * HOUR),
            make_event(49 * HOUR),
            make_event(60 * HOUR),
            make_event(61 * HOUR),
        ],
        ("net", "site", 1, 1, 0),
    ),
    "activity before the install": (
        [make_install(0), make_event(-25 * HOUR)],
        ("net", "site", 0, 0, 0),
    ),
    "no install": ([make_event(0), make_event(25 * HOUR)], None),
    "annotation in another case": (
        [make_event(0, "Install"), make_event(25 * HOUR)],
        None,
    ),
    "organic matches organic": (
        [make_install(0, **ORGANIC), make_event(25 * HOUR, **ORGANIC)],
        (None, None, 1, 0, 0),
    ),
    "spelt null matches null": (
        [
            make_install(0, **ORGANIC),
            make_event(25 * HOUR, network_id="NULL", site_id="NULL"),
        ],
        (None, None, 1, 0, 0),
    ),
    "empty text is not null": (
        [make_install(0, **ORGANIC), make_event(25 * HOUR, network_id="", site_id="")],
        (None, None, 0, 0, 0),
    ),
    "another network": (
        [make_install(0), make_event(25 * HOUR, **OTHER_NETWORK)],
        ("net", "site", 0, 0, 0),
    ),
    "site lost": (
        [make_install(0), make_event(25 * HOUR, site_id=None)],
        ("net", "site", 0, 0, 0),
    ),
    "a reinstall is no return": (
        [make_install(0), make_install(25 * HOUR)],
        ("net", "site", 0, 0, 0),
    ),
    "the latest install wins": (
        [
            make_install(0),
            make_event(80 * HOUR),
            make_install(30 * HOUR, **OTHER_NETWORK),
            make_event(55 * HOUR, **OTHER_NETWORK),
        ],
        ("other", "site", 1, 0, 0),
    ),
    "tied installs": (
        [make_install(0, **ORGANIC), make_install(0), make_event(25 * HOUR)],
        ("net", "site", 1, 0, 0),
    ),
    "milliseconds": (
        [
            make_install(0),
            make_event(0, timestamp=f"{START_EPOCH_SECONDS + 25 * HOUR}123"),
        ],
        ("net", "site", 1, 0, 0),
    ),
    "install at time zero": (
        [make_install(0, timestamp="0"), make_event(25 * HOUR)],
        None,
    ),
    "untimed activity": (
        [make_install(0), make_event(None), make_event(25 * HOUR)],
        ("net", "site", 1, 0, 0),
    ),
    "untimed install": ([make_install(None), make_event(25 * HOUR)], None),
}

# Maps the time offsets of a single event type to the expected recurrence mask.
RECURRENCE_CASES = {
    (0,): 0,
    (0, 0): 0,
    (0, DAY): 0,
    (0, DAY + 1): 4,
    (0, 2 * DAY): 4,
    (0, 2 * DAY + 1): 2,
    (0, 3 * DAY): 2,
    (0, 3 * DAY + 1): 1,
    (0, 90_000, 90_001): 4,
    (180_000, 0, 90_000): 6,
    (0, 90_000, 300_000): 5,
    (0, 180_000, 300_000): 3,
    (0, 90_000, 180_000, 30 * DAY): 7,
    (-START_EPOCH_SECONDS, 0): 1,
    (None,): 0,
    (None, 0, 90_000): 4,
}


@pytest.fixture(scope="module")
def retention_by_case(spark):
    rows = [
        row | {"ios_ifa": case}
        for case, (case_events, _) in RETENTION_CASES.items()
        for row in case_events
    ]
    result_df = install_retention(make_normalized_df(spark, rows), retained_only=False)
    return {row.device_id: tuple(row[2:]) for row in result_df.collect()}


@pytest.fixture(scope="module")
def mask_by_case(spark):
    rows = [
        make_event(offset, ios_ifa=str(case))
        for case in RECURRENCE_CASES
        for offset in case
    ]
    return {
        row.device_id: row.mask
        for row in event_recurrence(make_normalized_df(spark, rows)).collect()
    }


@pytest.mark.parametrize("case", RETENTION_CASES)
def test_retention_case(retention_by_case, case):
    assert retention_by_case.get(case) == RETENTION_CASES[case][1]


@pytest.mark.parametrize("case", RECURRENCE_CASES, ids=str)
def test_recurrence_case(mask_by_case, case):
    assert mask_by_case[str(case)] == RECURRENCE_CASES[case]


def test_install_after_cohort_day_does_not_supersede_earlier_install(spark):
    events_df = make_normalized_df(
        spark,
        [
            make_install(DAY - 1),
            make_install(DAY, **OTHER_NETWORK),
            make_event(2 * DAY),
        ],
    )
    assert_same_rows(install_retention(events_df), [])
    assert_same_rows(
        install_retention(events_df, cohort_day=START_DAY),
        [("app", "phone", "net", "site", 1, 0, 0)],
    )


def test_rejects_invalid_install_selection(spark):
    with pytest.raises(ValueError, match="'latest' or 'earliest'"):
        install_retention(make_normalized_df(spark, []), which="last")


def test_return_counts_only_before_next_install(spark):
    reinstall_offset = 40 * HOUR
    same_day_events = [
        make_event(30 * HOUR),
        make_event(38 * HOUR),
        make_event(46 * HOUR),
    ]
    boundary_case_installs = [
        make_install(0, ios_ifa="b"),
        make_install(reinstall_offset, ios_ifa="b"),
    ]
    rows = [make_install(12 * HOUR), make_install(reinstall_offset), *same_day_events]
    rows += [*boundary_case_installs, make_event(reinstall_offset, ios_ifa="b")]
    result_df = compute_retention_per_install(make_normalized_df(spark, rows))
    assert_same_rows(
        result_df.select(
            "device_id", col("install_time") - START_EPOCH_SECONDS, "ret_24h"
        ),
        [
            ("phone", 12 * HOUR, 1),
            ("phone", reinstall_offset, 0),
            ("b", 0, 0),
            ("b", reinstall_offset, 0),
        ],
    )


def test_gap_equal_to_timeout_does_not_end_session(spark):
    events_df = make_normalized_df(
        spark, [make_install(-1), make_event(1799), make_event(1799), make_event(3600)]
    )
    assert_same_rows(
        sessionize(events_df).drop("app_id", "device_id"),
        [
            (START_EPOCH_SECONDS - 1, START_EPOCH_SECONDS + 1799, 3, True),
            (START_EPOCH_SECONDS + 3600, START_EPOCH_SECONDS + 3600, 1, False),
        ],
    )


@pytest.mark.parametrize("job", [install_retention, event_recurrence])
def test_result_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, small_dir, job
):
    events_df = tables.events(spark, small_dir)
    perturbed_df = (
        events_df.unionByName(events_df.sample(0.5, seed=1)).repartition(5).drop("d")
    )
    assert_same_rows(job(perturbed_df), job(events_df))
