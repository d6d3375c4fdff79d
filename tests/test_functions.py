"""Tests for the row-level column functions."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from comeback.functions import bands, devices, text, times
from comeback.operators.normalize import normalize_events
from tests.builders import DAY, make_event, make_df

TIMESTAMP_CASES = {
    "1400716800": 1400716800,
    "1400716800123": 1400716800,
    "1400716800.9": 1400716800,
    "9999999999": 9999999999,
    "981258426": 981258426,
    "0000000007": 7,
    "0": 0,
    "-1": -1,
    "+12": 12,
    " 1400716800": None,
    "140071680 ": None,
    "140071680\n": None,
    "117568.919": None,
    "1.400716E9": None,
    "2014-05-22T00:00:00Z": None,
    "١٢٣": None,
    "-": None,
    "": None,
    "NULL": None,
    None: None,
}


def evaluate(spark, values, data_type, column_fn) -> list:
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_epoch_seconds_parses_first_ten_characters_as_integer(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, TIMESTAMP_CASES, "string", times.epoch_seconds) == list(
        TIMESTAMP_CASES.values()
    )


def test_days_and_hours_are_floored_before_1970(spark):
    assert evaluate(spark, [-1, 0, 3599], "long", times.hour_start) == [-3600, 0, 0]
    days = [date(1969, 12, 31), date(1970, 1, 1)]
    assert evaluate(spark, [-1, 0], "long", times.utc_date) == days


def test_bands_exclude_lower_bound_and_include_upper_bound(spark):
    ages = [
        None,
        -1,
        0,
        DAY,
        DAY + 1,
        2 * DAY,
        2 * DAY + 1,
        3 * DAY,
        3 * DAY + 1,
        900 * DAY,
    ]
    assert evaluate(spark, ages, "long", bands.band) == [
        None,
        -1,
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert evaluate(spark, ages, "long", bands.band_bit) == [
        0,
        0,
        0,
        0,
        4,
        4,
        2,
        2,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "fields, device, real",
    [
        (("i", "a", "u"), "i", ["i", "a", "u"]),
        ((None, "a", "a"), "a", ["a"]),
        ((None, None, "u"), "u", ["u"]),
        ((None, None, None), None, []),
        (("", "a", None), "", ["a"]),
        (("NULL", "a", None), None, ["a"]),
        (("000-00", "0", "00\n"), "000-00", ["00\n"]),
    ],
)
def test_device_resolution(spark, fields, device, real):
    df = make_df(spark, [fields], "ios_ifa string, android_id string, open_udid string")
    assert df.select(devices.device_id(), devices.valid_identifiers()).first() == (
        device,
        real,
    )


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("\\\t\n\rtnr \N{BYTE ORDER MARK}", max_size=8), min_size=40, max_size=40
    )
)
def test_escaping_round_trips_and_leaves_no_delimiters(spark, values):
    escaped = evaluate(spark, values, "string", text.join_escaped)
    assert not set("".join(escaped)) & set("\t\n\r")
    assert evaluate(spark, escaped, "string", text.split_escaped) == [
        [value] for value in values
    ]


def test_normalize_events_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="site_id, timestamp"):
        normalize_events(make_df(spark, [make_event(0)]).drop("site_id", "timestamp"))
