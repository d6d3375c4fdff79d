"""Ingestion, normalization and data quality queries for the event log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import audits, probes
from comeback.plans import ingest, probing
from comeback.queries import definitions as sql
from comeback.queries import tables
from comeback.sources.catalog import read_day_table
from comeback.sources.day_folders import DayRange
from comeback.sources.event_log import read_log
from comeback.sources.landed_files import inspect_files
from comeback.workspace import new_scratch_path, generate_unique_name

# Date ranges scanned by the standard data quality probes.
PROBE_DAY = date(2014, 4, 2)
PROBE_PERIOD = DayRange(date(2014, 3, 28), date(2014, 5, 28))
PROBE_DAYS = {
    "missing_device": DayRange.single(PROBE_DAY),
    "organic": DayRange.single(PROBE_PERIOD.first),
    "site_without_network": PROBE_PERIOD,
    "network_without_site": DayRange.single(PROBE_DAY),
    "source_outside_install": DayRange.single(PROBE_DAY),
}


def _run_probe(
    spark: SparkSession, data_dir: str, name: str, days: DayRange
) -> DataFrame:
    return probes.probe(
        read_log(spark, tables.path(data_dir, "attribution"), days), name
    )


def probe_named_table(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Run the five data quality probes on a catalog event table and return a boolean for each."""
    return probing.evaluate_probes(
        spark, table or tables.get_or_create_event_table(spark, data_dir), PROBE_DAYS
    )


PROBE_NAMED_TABLE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS probe, DATE '{days.first}' AS first_day, DATE '{days.last}' AS last_day,
        event_count, {name} AS match_count,
        ({name} = 0) = (probe IN ('site_without_network', 'source_outside_install')) AS holds
    FROM (
        SELECT {sql.PROBE_COUNTS} FROM attribution
        WHERE d BETWEEN DATE '{days.first}' AND DATE '{days.last}')"""
    for name, days in PROBE_DAYS.items()
)


def probe_missing_device(
    spark: SparkSession, data_dir: str, day: date = PROBE_DAY, table: str | None = None
) -> DataFrame:
    """Return one day's events with no device identifier, read from a catalog event table."""
    table = table or tables.get_or_create_event_table(spark, data_dir)
    return probes.probe(
        read_day_table(spark, table, DayRange.single(day)), "missing_device"
    )


PROBE_MISSING_DEVICE_SQL = f"""
SELECT * FROM attribution
WHERE d = DATE '{PROBE_DAY}' AND COALESCE(ios_ifa, android_id, open_udid) IS NULL"""


def probe_organic(
    spark: SparkSession, data_dir: str, day: date = PROBE_PERIOD.first
) -> DataFrame:
    """Return one day's events that are not attributed to an ad network."""
    return _run_probe(spark, data_dir, "organic", DayRange.single(day))


PROBE_ORGANIC_SQL = f"""
SELECT * FROM attribution WHERE d = DATE '{PROBE_PERIOD.first}' AND network_id IS NULL"""


def probe_site_without_network(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PROBE_PERIOD.first,
    last_day: date = PROBE_PERIOD.last,
) -> DataFrame:
    """Return events in a date range that violate the rule that a site requires a network."""
    return _run_probe(
        spark, data_dir, "site_without_network", DayRange(first_day, last_day)
    )


PROBE_SITE_WITHOUT_NETWORK_SQL = f"""
SELECT * FROM attribution
WHERE d BETWEEN DATE '{PROBE_PERIOD.first}' AND DATE '{PROBE_PERIOD.last}'
    AND network_id IS NULL AND site_id IS NOT NULL"""


def probe_network_without_site(
    spark: SparkSession, data_dir: str, day: date = PROBE_DAY
) -> DataFrame:
    """Return one day's events that have a network but no site."""
    return _run_probe(spark, data_dir, "network_without_site", DayRange.single(day))


PROBE_NETWORK_WITHOUT_SITE_SQL = f"""
SELECT * FROM attribution
WHERE d = DATE '{PROBE_DAY}' AND network_id IS NOT NULL AND site_id IS NULL"""


def probe_source_outside_install(
    spark: SparkSession, data_dir: str, day: date = PROBE_DAY
) -> DataFrame:
    """Return one day's events that have a network or site but no annotation."""
    return _run_probe(spark, data_dir, "source_outside_install", DayRange.single(day))


PROBE_SOURCE_OUTSIDE_INSTALL_SQL = f"""
SELECT * FROM attribution
WHERE d = DATE '{PROBE_DAY}' AND event_annotation IS NULL
    AND COALESCE(network_id, site_id) IS NOT NULL"""


def probe_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 example events for each probe."""
    return probes.get_probe_examples(tables.read_event_log(spark, data_dir))


def probe_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events matching each probe, by day and app."""
    return probes.count_probe_matches_by_day(tables.read_event_log(spark, data_dir))


PROBE_REPORT_BY_DAY_SQL = (
    f"SELECT d, app_id, {sql.PROBE_COUNTS} FROM attribution GROUP BY ALL"
)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event field: missing and distinct counts, max length and most frequent value."""
    return audits.profile_fields(tables.read_event_log(spark, data_dir))


FIELD_PROFILE_SQL = f"""
WITH cells AS (
    SELECT field_name, value, count(value) OVER (PARTITION BY field_name, value) AS copies
    FROM attribution UNPIVOT INCLUDE NULLS (value FOR field_name IN ({sql.EVENT_FIELDS})))
SELECT field_name, count(copies) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = 'NULL') AS null_text_count,
    count(*) FILTER (value = '') AS empty_count,
    count(DISTINCT value) AS distinct_count, CAST(max(length(value)) AS INT) AS max_length,
    first(value ORDER BY copies DESC, value) AS top_value, NULLIF(max(copies), 0) AS top_count
FROM (SELECT column_name AS field_name FROM (DESCRIBE SELECT {sql.EVENT_FIELDS} FROM attribution))
LEFT JOIN cells USING (field_name) GROUP BY field_name"""


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, future, on-time and late event timestamps per day partition."""
    return audits.audit_event_times(tables.read_event_log(spark, data_dir))


EVENT_TIME_AUDIT_SQL = f"""
WITH lagged AS (
    SELECT *, {sql.EVENT_TIME} AS event_time, d - {sql.utc_date("event_time")} AS lag
    FROM attribution)
SELECT d,
    CASE WHEN COALESCE(timestamp, 'NULL') = 'NULL' THEN 'absent'
        WHEN event_time IS NULL THEN 'malformed' WHEN event_time <= 0 THEN 'unset'
        WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN 'on_time' WHEN lag <= 7 THEN 'late'
        ELSE 'stale' END AS status,
    count(*) AS event_count,
    count(*) FILTER (length(timestamp) > 10) AS overlong_count,
    count(TRY_CAST(timestamp AS INT)) FILTER (regexp_full_match(timestamp, '[+-]?[0-9]+'))
        AS plain_count
FROM lagged GROUP BY ALL"""


def day_folder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every day in the log's date range, flagging missing and unusually small partitions."""
    return audits.audit_day_coverage(tables.read_event_log(spark, data_dir))


DAY_FOLDER_COVERAGE_SQL = """
WITH counts AS (SELECT d, count(*) AS n FROM attribution GROUP BY d),
calendar AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM counts),
compared AS (
    SELECT d, COALESCE(n, 0) AS event_count,
        median(n) OVER (ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_count
    FROM calendar LEFT JOIN counts USING (d))
SELECT *, CASE WHEN event_count = 0 THEN 'missing' WHEN event_count < usual_count / 2 THEN 'thin'
    ELSE 'ok' END AS status
FROM compared"""


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find app IDs, network IDs and annotations with inconsistent case or surrounding spaces."""
    return audits.find_spelling_variants(tables.read_event_log(spark, data_dir))


LABEL_SPELLING_VARIANTS_SQL = """
WITH spellings AS (
    SELECT field_name, variant, count(*) AS event_count
    FROM attribution UNPIVOT (variant FOR field_name IN (app_id, network_id, event_annotation))
    WHERE variant <> 'NULL' GROUP BY ALL)
SELECT *, first(variant) OVER alike AS usual_spelling, first(event_count) OVER alike AS usual_count
FROM spellings
WINDOW alike AS (
    PARTITION BY field_name, lower(trim(variant, ' ')) ORDER BY event_count DESC, variant)
QUALIFY variant <> usual_spelling"""


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw Avro file for integrity, schema drift and duplicates."""
    return audits.audit_landed_files(
        inspect_files(tables.read(spark, data_dir, "landed_files"))
    )


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw Avro files into a day-partitioned catalog table and return its contents."""
    files_df = tables.read(spark, data_dir, "landed_files")
    output_dir = new_scratch_path(spark, "load")
    return ingest.load_landed_files(
        files_df,
        generate_unique_name("landed_events"),
        f"{output_dir}/events",
        f"{output_dir}/unreadable",
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the normalized events, quarantining rows without a parsable timestamp."""
    log_df = read_log(spark, tables.path(data_dir, "attribution"))
    output_dir = new_scratch_path(spark, "clean")
    return ingest.store_clean_events(
        log_df, f"{output_dir}/events", f"{output_dir}/quarantine"
    )


NORMALIZE_EVENTS_SQL = (
    f"WITH {sql.CLEAN_CTE} SELECT * FROM clean WHERE event_time IS NOT NULL"
)


def dedup_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the log with resent events deduplicated."""
    return ingest.store_without_resends(
        tables.read_event_log(spark, data_dir), new_scratch_path(spark, "events")
    )


DEDUP_EVENT_LOG_SQL = f"""
SELECT {sql.EVENT_FIELDS}, min(d) AS d, count(*) AS copy_count FROM attribution GROUP BY ALL"""
