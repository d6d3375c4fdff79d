"""Health reports on what the collectors deliver: fields, clocks, days and files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    length,
    lit,
    lower,
    median,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)

from comeback.functions.text import NULL_TEXT, parse_null
from comeback.functions.times import TIME_DIGITS, parse_integer, utc_date
from comeback.operators.keyed import with_aggregates
from comeback.operators.normalize import event_time
from comeback.schema import DAY_COLUMN, EVENT_FIELDS
from comeback.workspace import checkpoint

# Rows that land more than this many days after their event are stale rather than late.
LATE_DAYS = 7
# A day folder is thin below this share of the median of the days before it.
LOW_VOLUME_RATIO = 0.5
BASELINE_DAYS = 7
SPELLING_FIELDS = ("app_id", "network_id", "event_annotation")


def profile_fields(log: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Per text field: how it goes missing, its exact distinct count, longest and commonest value.

    All fields are counted in one scan. Among equally common values the smallest is on top.
    """
    value, rows = col("value"), col("count")

    def rows_where(condition: Column) -> Column:
        return F.sum(when(condition, rows).otherwise(0))

    present_rows = when(value.isNotNull(), rows)
    commonest = F.min(when(value.isNotNull(), struct(-rows, value)))
    # These count for nothing, but give every field a row even if the log is empty.
    every_field = log.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(fields))).alias("field_name"), lit(0).alias("count")
    )
    return (
        log.unpivot([], list(fields), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
        .unionByName(every_field, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            rows_where(value.isNull()).alias("null_count"),
            rows_where(value == NULL_TEXT).alias("null_text_count"),
            rows_where(value == "").alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            commonest["value"].alias("top_value"),
            F.max(present_rows).alias("top_count"),
        )
    )


def audit_event_times(log: DataFrame) -> DataFrame:
    """Per day folder, how many times are absent, malformed, unset, future, on time, late or stale.

    `overlong_count` counts timestamps that had to be cut to seconds, and `plain_count` those that a
    consumer with 32-bit integers could parse as they stand.
    """
    timestamp = col("timestamp")
    time = col("event_time")
    lag = datediff(DAY_COLUMN, utc_date(time))
    status = (
        when(parse_null(timestamp).isNull(), "absent")
        .when(time.isNull(), "malformed")
        .when(time <= 0, "unset")
        .when(lag < 0, "future")
        .when(lag == 0, "on_time")
        .when(lag <= LATE_DAYS, "late")
        .otherwise("stale")
    )
    return (
        log.withColumn("event_time", event_time())
        .groupBy(DAY_COLUMN, status.alias("status"))
        .agg(
            F.count("*").alias("event_count"),
            count_if(length(timestamp) > TIME_DIGITS).alias("overlong_count"),
            count_if(parse_integer(timestamp).between(-(2**31), 2**31 - 1)).alias(
                "plain_count"
            ),
        )
    )


def audit_day_coverage(log: DataFrame) -> DataFrame:
    """Every calendar day of the log with its rows, and whether it is `missing`, `thin` or `ok`.

    Runs take a missing day as a day on which nobody came back, so check this before trusting one.
    `usual_count` is the median of the previous week's folders.
    """
    counts = log.groupBy(DAY_COLUMN).count()
    calendar = counts.agg(sequence(F.min(DAY_COLUMN), F.max(DAY_COLUMN)).alias("days"))
    offset = col("offset")
    count = col("event_count")
    weeks = (
        counts.withColumn("offset", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .groupBy(date_add(DAY_COLUMN, offset).alias(DAY_COLUMN))
        .agg(
            F.sum(when(offset == 0, col("count"))).alias("event_count"),
            median(when(offset > 0, col("count"))).alias("usual_count"),
        )
    )
    status = (
        when(count == 0, "missing")
        .when(count < LOW_VOLUME_RATIO * col("usual_count"), "thin")
        .otherwise("ok")
    )
    return (
        calendar.select(explode("days").alias(DAY_COLUMN))
        .join(weeks, DAY_COLUMN, "left")
        .fillna(0, ["event_count"])
        .withColumn("status", status)
    )


def find_spelling_variants(
    log: DataFrame, fields: Sequence[str] = SPELLING_FIELDS
) -> DataFrame:
    """Values that differ from a commoner one only in case or outer spaces.

    The jobs compare text as it stands, so each of these splits an app, loses a network its returns
    or hides an install.
    """
    spellings = (
        log.unpivot([], list(fields), "field_name", "variant")
        .groupBy("field_name", "variant")
        .agg(F.count("*").alias("event_count"))
        .withColumn("folded", lower(trim(parse_null("variant"))))
    )
    commonest = F.min(struct(-col("event_count"), "variant"))
    usual = spellings.groupBy("field_name", "folded").agg(
        commonest["variant"].alias("usual_spelling"),
        F.max("event_count").alias("usual_count"),
    )
    return (
        spellings.join(usual, ["field_name", "folded"])
        .where(col("variant") != col("usual_spelling"))
        .drop("folded")
    )


def audit_landed_files(inspected: DataFrame) -> DataFrame:
    """Per raw file: its status and records, its schema drift, and the first file like it.

    `inspected` is the output of `sources.landed_files.inspect_files`.
    """
    # Inspecting decodes every record, and finding the copies reads its outcome more than once.
    inspected = checkpoint(inspected)
    expected = lit(list(EVENT_FIELDS))
    found = col("field_names")
    return with_aggregates(
        inspected, ["digest"], first_copy_id=F.min("file_id")
    ).select(
        "file_id",
        DAY_COLUMN,
        "byte_count",
        "status",
        "record_count",
        sort_array(array_except(expected, found)).alias("missing_fields"),
        sort_array(array_except(found, expected)).alias("extra_fields"),
        "first_copy_id",
    )
