"""Normalize raw log rows into the events shared by the analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from comeback.functions.devices import device_id
from comeback.functions.text import NULL_TEXT, parse_null
from comeback.functions.times import epoch_seconds
from comeback.schema import (
    DAY_COLUMN,
    EVENT_FIELDS,
    LABEL_FIELDS,
    SOURCE_FIELDS,
    require_columns,
)

INSTALL_ANNOTATION = "install"


def select_event_fields(event_log: DataFrame) -> DataFrame:
    """Select only the ten event fields."""
    require_columns(event_log.columns, EVENT_FIELDS, "The event log")
    return event_log.select(*EVENT_FIELDS)


def event_time() -> Column:
    """Parse the raw `timestamp` to Unix seconds, or null if it is missing or invalid."""
    return epoch_seconds(col("timestamp"))


def normalize_events(
    event_log: DataFrame, device: Column | None = None, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return one normalized event per log row.

    The identifiers become one `device_id` (or `device`, if given), the string `NULL` becomes null,
    `timestamp` becomes `event_time`, and `is_install` flags installs. Rows without a valid
    timestamp are kept, with a null `event_time`. Column `d` is passed through if present, followed
    by any `extra` columns computed from the raw row.
    """
    require_columns(event_log.columns, EVENT_FIELDS, "The event log")
    return event_log.select(
        parse_null("app_id").alias("app_id"),
        (device_id() if device is None else device).alias("device_id"),
        *(parse_null(name).alias(name) for name in (*SOURCE_FIELDS, *LABEL_FIELDS)),
        event_time().alias("event_time"),
        col("event_annotation").eqNullSafe(INSTALL_ANNOTATION).alias("is_install"),
        *([DAY_COLUMN] if DAY_COLUMN in event_log.columns else []),
        *extra,
    )


def filter_with_event_time(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `event_time`."""
    return events.where(col("event_time").isNotNull())


def filter_with_device_id(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `device_id`."""
    return events.where(col("device_id").isNotNull())


def filter_activity_events(events: DataFrame) -> DataFrame:
    """Keep non-install events with a non-null `event_time`."""
    return filter_with_event_time(events.where(~col("is_install")))


def last_log_day(df: DataFrame) -> Column:
    """Return the maximum `d` in `df` as a scalar subquery."""
    return df.agg(F.max(DAY_COLUMN)).scalar()


def parse_nulls(df: DataFrame) -> DataFrame:
    """Replace the string `NULL` with null in every string column."""
    return df.withColumns({name: parse_null(name) for name in _get_string_columns(df)})


def encode_nulls(df: DataFrame) -> DataFrame:
    """Replace null with the string `NULL` in every string column, as the warehouse stores it."""
    return df.fillna(NULL_TEXT, _get_string_columns(df))


def _get_string_columns(df: DataFrame) -> Sequence[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def deduplicate_events(event_log: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest arrival day and adding a `copy_count`.

    Rows are duplicates if the raw values of all ten event fields are equal.
    """
    return event_log.groupBy(*EVENT_FIELDS).agg(
        F.min(DAY_COLUMN).alias(DAY_COLUMN), count("*").alias("copy_count")
    )
