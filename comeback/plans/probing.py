"""Run read-only data quality probes on a catalog event table, without copying it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct

from comeback.operators.probes import EXPECTED_ABSENT, PROBES, get_required_fields
from comeback.sources.catalog import read_day_table
from comeback.sources.day_folders import DayRange


def _probe_result_struct(name: str, days: DayRange) -> Column:
    match_count = count_if(days.condition() & expr(PROBES[name]))
    return struct(
        lit(name).alias("probe"),
        lit(days.first).alias("first_day"),
        lit(days.last).alias("last_day"),
        count_if(days.condition()).alias("event_count"),
        match_count.alias("match_count"),
        (match_count == 0 if name in EXPECTED_ABSENT else match_count > 0).alias(
            "holds"
        ),
    )


def evaluate_probes(
    spark: SparkSession, table_name: str, days_by_probe: Mapping[str, DayRange]
) -> DataFrame:
    """Return one row per probe with its event count, match count and whether it passed (`holds`).

    Each probe covers its own day range. All probes share one scan of only the required days and columns.
    """
    required_fields = sorted(
        {field for name in days_by_probe for field in get_required_fields(name)}
    )
    probe_results = array(
        *(_probe_result_struct(name, days) for name, days in days_by_probe.items())
    )
    events = read_day_table(
        spark, table_name, *days_by_probe.values(), required=required_fields
    )
    return events.agg(probe_results.alias("answers")).select(inline("answers"))
