"""Process device erasure requests and report row counts for auditing."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from comeback.functions.devices import is_real_identifier
from comeback.operators.lookups import MAX_BROADCAST_BYTES, DeviceLookup
from comeback.schema import DAY_COLUMN
from comeback.session import small_tasks
from comeback.sources.day_folders import (
    list_partition_days,
    read_day_partitions,
    write_day_partitions,
)
from comeback.sources.files import input_bytes
from comeback.sources.versioned import VersionedTable


def _build_erasure_report(
    table_name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    day = (
        col(DAY_COLUMN)
        if DAY_COLUMN in before.columns
        else lit(None).cast("date").alias(DAY_COLUMN)
    )
    snapshots = ((before, False), (after, True))
    tagged_dfs = (
        df.select(day, "app_id", lit(is_output).alias("stored"))
        for df, is_output in snapshots
    )
    output_count = count_if("stored")
    input_count = count_if(~col("stored"))
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(lit(table_name).alias("table_name"), DAY_COLUMN, "app_id")
        .agg(
            output_count.alias("kept_count"),
            (input_count - output_count).alias("erased_count"),
        )
    )


def erase_devices(
    log: DataFrame,
    facts: DataFrame,
    requests: DataFrame,
    log_output: str,
    facts_output: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Write the log and fact table without the requested devices and return an erasure report.

    A request removes rows of its app that contain its device ID in any identifier field. Requests
    for placeholder IDs are ignored, since many devices share them. The inputs are not modified, and
    a rerun overwrites both outputs. The report has `kept_count` (read from the written tables) and
    `erased_count` per table, day and app.

    To complete an erasure, delete the source data and expire the versions replaced by reruns.
    """
    spark = log.sparkSession
    erasure_lookup = DeviceLookup(
        requests.where(is_real_identifier(col("device_id"))), max_broadcast_bytes
    )
    output_table = VersionedTable(spark, facts_output)
    # If the requests are too large to broadcast, the joins also sort the entire log.
    with small_tasks(spark, input_bytes(log)):
        write_day_partitions(
            erasure_lookup.others(log),
            log_output,
            list_partition_days(spark, log_output),
        )
        output_table.overwrite(erasure_lookup.others(facts, ["device_id"]))
    log_report = _build_erasure_report(
        "attribution", log, read_day_partitions(spark, log_output, log.schema)
    )
    return log_report.union(
        _build_erasure_report("fact_user_retention", facts, output_table.read())
    )
