"""Parse retention output lines, `(line_id, run_day, line_text)`, for loading into a table.

A valid line has tab-separated app, device, network, site and three flags of `0` or `1`. Fields are
not unquoted or trimmed, and backslash escapes are decoded only in lines where the optional
`is_escaped` column is true.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from comeback.functions.text import split_escaped, split_fields
from comeback.operators.keyed import deduplicate_by_key
from comeback.schema import DEVICE_KEY, RETENTION_SCHEMA

# These columns order a device's lines from oldest to newest.
LINE_ORDER = ("run_day", "line_id")

_VALID_LINE_PATTERN = r"\A(?:[^\t]*+\t){4}[01]\t[01]\t[01]\z"


def _is_valid() -> Column:
    return col("line_text").rlike(_VALID_LINE_PATTERN)


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into retention rows plus `run_day` and `line_id`. `NULL` stays a string."""
    columns = (
        col("fields")[position].cast(field.dataType).alias(field.name)
        for position, field in enumerate(RETENTION_SCHEMA)
    )
    is_escaped = col("is_escaped") if "is_escaped" in lines.columns else False
    return (
        lines.where(_is_valid())
        .withColumn("fields", split_escaped(col("line_text"), is_escaped))
        .select(*columns, *LINE_ORDER)
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their `field_count` and rejection `reason`."""
    expected_field_count = len(RETENTION_SCHEMA)
    reason = (
        when(col("line_text") == "", "empty")
        .when(col("field_count") < expected_field_count, "too_few_fields")
        .when(col("field_count") > expected_field_count, "too_many_fields")
        .otherwise("bad_flag")
    )
    return (
        lines.where(~_is_valid())
        .select("line_id", "run_day", "line_text")
        .withColumn("field_count", size(split_fields("line_text")))
        .withColumn("reason", reason)
    )


def get_latest_per_device(df: DataFrame) -> DataFrame:
    """Return the latest row per device from the output of `parse_valid_lines`."""
    return deduplicate_by_key(df, DEVICE_KEY, LINE_ORDER)
