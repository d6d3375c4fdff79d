"""Helpers for event times in integer Unix seconds, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    unix_date,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
TIME_DIGITS = 10

_EPOCH = date(1970, 1, 1)


def is_integer_text(text: Column) -> Column:
    """Return whether `text` is an optional sign followed by ASCII digits, with no whitespace."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def parse_integer(text: Column) -> Column:
    """Strictly parse `text` as a 64-bit integer, returning null if it is invalid."""
    return when(is_integer_text(text), text.try_cast("long"))


def epoch_seconds(timestamp: Column) -> Column:
    """Parse a device timestamp string as Unix seconds, returning null if it is not numeric.

    Unix seconds have ten digits, so truncating to ten also handles milliseconds and fractions.
    """
    digits = substring(timestamp, 1, TIME_DIGITS)
    seconds = digits.try_cast("long")
    # Casting ignores surrounding whitespace. A value with ten significant digits cannot contain
    # any, so the regex only runs on the few remaining rows.
    return when((seconds >= 10 ** (TIME_DIGITS - 1)) | is_integer_text(digits), seconds)


def epoch_day(seconds: Column) -> Column:
    """Convert Unix seconds to the number of UTC days since 1970-01-01."""
    return floor(seconds / DAY_SECONDS).cast("int")


def utc_date(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC date."""
    return date_from_unix_date(epoch_day(seconds))


def hour_start(seconds: Column) -> Column:
    """Round Unix seconds down to the hour, including for times before 1970."""
    return seconds - pmod(seconds, lit(HOUR_SECONDS))


def day_end_seconds(day: Column) -> Column:
    """Return midnight UTC at the end of `day`, in Unix seconds."""
    return (unix_date(day).cast("long") + 1) * DAY_SECONDS


def day_start_seconds(day: date) -> int:
    """Return midnight UTC at the start of `day`, in Unix seconds."""
    return (day - _EPOCH).days * DAY_SECONDS
