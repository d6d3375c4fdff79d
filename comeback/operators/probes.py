"""Data quality probes: predicates on raw rows that test assumptions about attribution.

Probes run before normalization, so only real nulls count as missing; the string `NULL` is a value.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from comeback.functions.times import hour_start
from comeback.operators.normalize import event_time
from comeback.schema import DAY_COLUMN, EVENT_FIELDS, require_columns

PROBES = {
    "missing_device": "ios_ifa IS NULL AND android_id IS NULL AND open_udid IS NULL",
    "organic": "network_id IS NULL",
    "site_without_network": "network_id IS NULL AND site_id IS NOT NULL",
    "network_without_site": "network_id IS NOT NULL AND site_id IS NULL",
    "source_outside_install": (
        "event_annotation IS NULL AND (network_id IS NOT NULL OR site_id IS NOT NULL)"
    ),
}
# These probes check that no rows match; the others check that some do.
EXPECTED_ABSENT = ("site_without_network", "source_outside_install")
MAX_EXAMPLES_PER_PROBE = 20


def get_required_fields(probe_name: str) -> list[str]:
    """Return the event fields referenced by the given probe."""
    if probe_name not in PROBES:
        raise ValueError(
            f"Unknown probe {probe_name!r}; choose from {', '.join(PROBES)}"
        )
    return [field for field in EVENT_FIELDS if field in PROBES[probe_name]]


def probe(event_log: DataFrame, probe_name: str, limit: int | None = None) -> DataFrame:
    """Return the rows matching a probe unchanged, or an arbitrary `limit` of them if given."""
    require_columns(event_log.columns, get_required_fields(probe_name), "The event log")
    matches = event_log.where(PROBES[probe_name])
    return matches if limit is None else matches.limit(limit)


def get_probe_examples(
    event_log: DataFrame, limit: int = MAX_EXAMPLES_PER_PROBE
) -> DataFrame:
    """Return up to `limit` rows per probe with a leading `probe` column. Tasks stop at the limit."""
    examples = (
        probe(event_log, name, limit).select(lit(name).alias("probe"), "*")
        for name in PROBES
    )
    return reduce(DataFrame.unionByName, examples)


def count_probe_matches(event_log: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return `event_count` and each probe's match count per group. Supports streaming input."""
    return event_log.groupBy(*group_cols).agg(
        count("*").alias("event_count"),
        *(count_if(expr(condition)).alias(name) for name, condition in PROBES.items()),
    )


def count_probe_matches_by_day(event_log: DataFrame) -> DataFrame:
    """Count probe matches per day partition and app."""
    return count_probe_matches(event_log, DAY_COLUMN, "app_id")


def count_probe_matches_by_hour(event_log: DataFrame) -> DataFrame:
    """Count probe matches per event-time hour; rows without a time share a null `hour_start`."""
    return count_probe_matches(event_log, hour_start(event_time()).alias("hour_start"))
