"""Device lookup, identity resolution and audience queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import audience, identity, lookups, retention
from comeback.queries import definitions as sql
from comeback.queries import tables
from comeback.schema import LABEL_FIELDS
from comeback.sources.day_folders import DayRange
from comeback.sources.event_log import read_log

# Test app and handset whose events are used to verify tracking end to end.
TEST_APP = "7e57a990-1c2d-4e3f-8a4b-5c6d7e8f9a0b"
TEST_HANDSET = "7e57de71ce00a1b2"


def count_device_events(
    spark: SparkSession,
    data_dir: str,
    app_id: str = TEST_APP,
    device_id: str = TEST_HANDSET,
    day: date = tables.RUN_FIRST_DAY,
    schema_file: str | None = None,
) -> DataFrame:
    """Count a device's organic events for one app in one day of raw Avro files."""
    input_path = tables.path(data_dir, "landed_files")
    unused_fields = ("site_id", *LABEL_FIELDS, "timestamp")
    log_df = read_log(
        spark, input_path, DayRange.single(day), schema_file, unused_fields
    )
    return lookups.count_device_events(log_df, app_id, device_id)


# SQL cannot decode the Avro files, so their events must be supplied as the `attribution` table.
TEST_HANDSET_EVENT_COUNT_SQL = f"""
SELECT count(*) AS event_count FROM attribution
WHERE app_id = '{TEST_APP}' AND network_id IS NULL
    AND '{TEST_HANDSET}' IN (ios_ifa, android_id, open_udid)"""


def lookup_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organic events of all requested devices."""
    device_lookup = lookups.DeviceLookup(tables.read(spark, data_dir, "device_lookups"))
    return device_lookup.events(tables.read_event_log(spark, data_dir))


LOOKUP_DEVICE_EVENTS_SQL = f"""
SELECT * FROM attribution e WHERE EXISTS (FROM device_lookups r WHERE {sql.LOOKUP_JOIN_CONDITION})"""


def count_lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organic event count and first and last day seen for each lookup request."""
    device_lookup = lookups.DeviceLookup(tables.read(spark, data_dir, "device_lookups"))
    return device_lookup.counts(tables.read_event_log(spark, data_dir))


COUNT_LOOKUP_EVENTS_SQL = f"""
WITH matches AS (
    SELECT lookup_id, d FROM device_lookups r JOIN attribution e ON {sql.LOOKUP_JOIN_CONDITION})
SELECT lookup_id, count(d) AS event_count, min(d) AS first_day, max(d) AS last_day
FROM device_lookups LEFT JOIN matches USING (lookup_id) GROUP BY lookup_id"""


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers that map to more than one device ID."""
    return identity.find_identifier_conflicts(tables.read_event_log(spark, data_dir))


IDENTIFIER_CONFLICTS_SQL = f"""
WITH held AS (
    SELECT unnest(list_distinct([ios_ifa, android_id, open_udid])) AS id_value,
        {sql.DEVICE_ID} AS device_id
    FROM attribution)
SELECT id_value, count(DISTINCT [device_id]) AS device_count, count(*) AS event_count
FROM held WHERE {sql.is_real_identifier("id_value")} GROUP BY id_value HAVING device_count > 1"""


def link_device_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each identifier to its handset ID."""
    return identity.link_identifiers(tables.read_event_log(spark, data_dir))


_HANDSETS = f"""
carried AS (
    SELECT *, [value FOR value IN [ios_ifa, android_id, open_udid]
        IF {sql.is_real_identifier("value")}] AS ids
    FROM attribution),
links AS (SELECT DISTINCT a, unnest(ids) AS b FROM (SELECT unnest(ids) AS a, ids FROM carried)),
reached(id_value, origin) AS (
    SELECT a, a FROM links
    UNION SELECT b, origin FROM reached JOIN links ON a = id_value WHERE origin < b),
handsets AS (SELECT id_value, min(origin) AS handset_id FROM reached GROUP BY id_value)"""

LINK_DEVICE_IDENTIFIERS_SQL = f"""
WITH RECURSIVE {_HANDSETS}
SELECT *, count(*) OVER (PARTITION BY handset_id) AS identifier_count FROM handsets"""


def linked_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute install retention by handset, so an identifier reset does not count as churn."""
    return retention.install_retention(
        identity.normalize_by_handset(tables.read_event_log(spark, data_dir))
    )


LINKED_DEVICE_RETENTION_SQL = f"""
WITH RECURSIVE {_HANDSETS},
relabelled AS (
    SELECT carried.* REPLACE (handset_id AS ios_ifa)
    FROM carried JOIN handsets ON id_value = ids[1]),
seen AS (SELECT 0 AS scope, {sql.CLEAN_COLUMNS} FROM relabelled),
{sql.SCOPED_ATTRIBUTION_CTES}
SELECT {sql.RETENTION_FIELDS} FROM outcomes WHERE mask > 0"""


def active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily active, weekly active and new device counts per app."""
    return audience.count_active_devices(tables.events(spark, data_dir))


ACTIVE_DEVICES_SQL = f"""
WITH {sql.CLEAN_CTE},
visits AS (
    SELECT DISTINCT app_id, device_id, {sql.utc_date("event_time")} AS visit,
        min(visit) OVER (PARTITION BY app_id, device_id) AS first_visit
    FROM clean WHERE device_id IS NOT NULL AND event_time IS NOT NULL)
SELECT days.app_id, event_day, count(*) FILTER (visit = event_day) AS daily_devices,
    count(DISTINCT device_id) AS weekly_devices,
    count(*) FILTER (first_visit = event_day) AS new_devices
FROM (SELECT DISTINCT app_id, visit AS event_day FROM visits) days
JOIN visits ON {sql.null_safe_join_condition("days", "visits", "app_id")}
    AND visit BETWEEN event_day - 6 AND event_day
GROUP BY ALL"""


def heaviest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 devices by event count."""
    return audience.top_devices_by_event_count(tables.events(spark, data_dir))


HEAVIEST_DEVICES_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT CAST(row_number() OVER (
        ORDER BY count(*) DESC, app_id NULLS FIRST, device_id NULLS FIRST) AS INT) AS device_rank,
    app_id, device_id, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS event_share,
    count(*) FILTER (is_install) AS install_rows,
    count(DISTINCT [network_id, site_id]) AS source_count
FROM clean GROUP BY app_id, device_id QUALIFY device_rank <= 100"""


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices shared by each pair of apps."""
    return audience.audience_overlap(tables.events(spark, data_dir))


APP_AUDIENCE_OVERLAP_SQL = f"""
WITH {sql.CLEAN_CTE},
members AS (
    SELECT app_id, device_id, count(*) OVER (PARTITION BY app_id) AS devices
    FROM clean WHERE {sql.is_real_identifier("device_id")} GROUP BY app_id, device_id)
SELECT a.app_id AS app_a, b.app_id AS app_b, count(*) AS shared_devices, a.devices AS devices_a,
    b.devices AS devices_b, count(*) / (a.devices + b.devices - count(*)) AS jaccard
FROM members a JOIN members b ON a.device_id = b.device_id AND a.app_id < b.app_id
GROUP BY app_a, app_b, devices_a, devices_b"""


def sample_device_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event history for a deterministic 10% sample of devices."""
    return audience.sample_devices(tables.read_event_log(spark, data_dir))
