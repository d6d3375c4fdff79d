"""Upserts, deduplication, reconciliation and rollups for the retention fact table.

The table has always been append-only, so it contains duplicate and conflicting rows. A missing value
may be null or the string `NULL`; all operators here normalize both to null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping, lit

from comeback.functions.bands import distinct_identifiers
from comeback.operators.keyed import join_lookup, join_on_keys
from comeback.operators.normalize import parse_nulls
from comeback.operators.result_lines import get_latest_per_device
from comeback.schema import (
    DEVICE_KEY,
    DEVICE_SOURCE_KEY,
    FLAGS,
    RETENTION_FIELDS,
    SOURCE_FIELDS,
)


def _select_retention_fields(df: DataFrame) -> DataFrame:
    return parse_nulls(df.select(*RETENTION_FIELDS))


def _normalize_flags(facts: DataFrame) -> DataFrame:
    """Select the retention fields, setting any flag value other than 1 (including null) to 0."""
    flags = {flag: col(flag).eqNullSafe(1).cast("int") for flag in FLAGS}
    return _select_retention_fields(facts).withColumns(flags)


def upsert_results(target: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert each device's latest result into `target`, replacing all of its older rows.

    `results` must be valid result lines. Output rows include their source `run_day` and this
    merge's `outcome`: `inserted`, `updated` or `kept`. If `target` is the output of an earlier
    merge, its rows from a later run than the incoming result are kept.
    """
    if "run_day" not in target.columns:
        target = target.withColumn("run_day", lit(None).cast("date"))
    existing_rows = parse_nulls(target.select(*RETENTION_FIELDS, "run_day"))
    existing_devices = existing_rows.groupBy(*DEVICE_KEY).agg(
        F.max("run_day").alias("stored_day"), lit("updated").alias("outcome")
    )
    upserts = (
        join_on_keys(
            get_latest_per_device(parse_nulls(results)),
            existing_devices,
            DEVICE_KEY,
            "left",
        )
        .where(col("stored_day").isNull() | (col("stored_day") <= col("run_day")))
        .select(
            *existing_rows.columns,
            coalesce("outcome", lit("inserted")).alias("outcome"),
        )
    )
    unchanged_rows = join_lookup(
        existing_rows, upserts.select(*DEVICE_KEY), DEVICE_KEY, "left_anti"
    )
    return unchanged_rows.withColumn("outcome", lit("kept")).unionByName(upserts)


def merge_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by device and source, setting each flag that is set in any duplicate."""
    return (
        _normalize_flags(facts)
        .withColumn("mask", distinct_identifiers())
        .groupBy(*DEVICE_SOURCE_KEY)
        .agg(
            *(F.max(flag).alias(flag) for flag in FLAGS),
            count("*").alias("row_count"),
            (F.min("mask") != F.max("mask")).alias("conflicting"),
        )
    )


def reconcile(facts: DataFrame, results: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between the run results and the fact table."""
    is_result_line = col("is_line")
    return (
        _select_retention_fields(results)
        .withColumn("is_line", lit(True))
        .unionByName(_select_retention_fields(facts).withColumn("is_line", lit(False)))
        .groupBy(*RETENTION_FIELDS)
        .agg(
            count_if(is_result_line).alias("line_count"),
            count_if(~is_result_line).alias("table_count"),
        )
        .where(col("line_count") != col("table_count"))
    )


def rollup_retention(facts: DataFrame) -> DataFrame:
    """Count rows, devices and retained devices by site (`depth` 3), network (2), app (1) and overall (0).

    Aggregating to one row per device in each group first turns the four distinct counts into sums.
    """
    grouping_sets = [DEVICE_KEY, (*DEVICE_KEY, "network_id"), DEVICE_SOURCE_KEY]
    depth = lit(3) - grouping("network_id") - grouping("site_id")
    per_device = (
        _normalize_flags(facts)
        .groupingSets(grouping_sets, *DEVICE_SOURCE_KEY)
        .agg(
            depth.alias("depth"),
            count("*").alias("row_count"),
            lit(1).alias("device_count"),
            *(F.max(flag).alias(flag.replace("ret", "retained")) for flag in FLAGS),
        )
    )
    measures = [
        name for name in per_device.columns if name not in (*DEVICE_SOURCE_KEY, "depth")
    ]
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    subtotals = per_device.groupBy("depth", "app_id", *SOURCE_FIELDS).agg(*sums)
    # Each device belongs to one app, so the app subtotals sum to the grand total.
    grand_total = subtotals.where(col("depth") == 1).agg(lit(0).alias("depth"), *sums)
    return subtotals.unionByName(grand_total, allowMissingColumns=True)
