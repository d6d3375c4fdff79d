"""Individual job steps, each applied to a full table, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from comeback.functions import bands, devices, text, times
from comeback.operators import installs, normalize, recurrence, retention
from comeback.operators.probes import MAX_EXAMPLES_PER_PROBE
from comeback.plans.exports import clone_table
from comeback.queries import definitions as sql
from comeback.queries import tables
from comeback.queries.quality import probe_organic
from comeback.queries.retention import INSTALL_RETENTION_SQL, RETENTION_INCREMENTAL_SQL
from comeback.schema import (
    DEVICE_KEY,
    DEVICE_SOURCE_KEY,
    IDENTIFIER_FIELDS,
    RETENTION_FIELDS,
)
from comeback.sources import tsv
from comeback.workspace import new_scratch_path


def project_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten event fields used by the jobs."""
    return normalize.select_event_fields(tables.read_event_log(spark, data_dir))


PROJECT_EVENT_FIELDS_SQL = f"SELECT {sql.EVENT_FIELDS} FROM attribution"


def resolve_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's identifiers and resolved device ID."""
    device_id_col = devices.device_id().alias("device_id")
    return tables.read_event_log(spark, data_dir).select(
        *IDENTIFIER_FIELDS, device_id_col
    )


RESOLVE_DEVICE_ID_SQL = f"""
SELECT ios_ifa, android_id, open_udid, {sql.DEVICE_ID} AS device_id FROM attribution"""


def parse_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timestamp as an integer, without converting milliseconds to seconds."""
    epoch_col = times.parse_integer(col("timestamp")).alias("number")
    return tables.read_event_log(spark, data_dir).select("timestamp", epoch_col)


PARSE_EPOCH_SECONDS_SQL = """
SELECT timestamp, CASE WHEN regexp_full_match(timestamp, '[+-]?[0-9]+')
    THEN TRY_CAST(timestamp AS BIGINT) END AS number
FROM attribution"""


def truncate_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp and its event time, truncated to epoch seconds."""
    event_time_col = normalize.event_time().alias("event_time")
    return tables.read_event_log(spark, data_dir).select("timestamp", event_time_col)


TRUNCATE_EPOCH_SECONDS_SQL = (
    f"SELECT timestamp, {sql.EVENT_TIME} AS event_time FROM attribution"
)


def classify_install_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's device key, annotation and `is_install` flag."""
    return tables.events(spark, data_dir).select(
        *DEVICE_KEY, "event_annotation", "is_install"
    )


CLASSIFY_INSTALL_EVENTS_SQL = f"""
WITH {sql.CLEAN_CTE} SELECT app_id, device_id, event_annotation, is_install FROM clean"""


def drop_missing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device key and time of each event with a non-null `event_time`."""
    return normalize.filter_with_event_time(tables.events(spark, data_dir)).select(
        *DEVICE_KEY, "event_time"
    )


DROP_MISSING_TIMESTAMPS_SQL = f"""
WITH {sql.CLEAN_CTE} SELECT app_id, device_id, event_time FROM clean WHERE event_time IS NOT NULL"""


def first_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest event time per event key, from which recurrence is measured."""
    return recurrence.get_first_event_times(tables.events(spark, data_dir))


FIRST_EVENT_TIME_SQL = f"""
WITH {sql.CLEAN_CTE} SELECT {sql.EVENT_KEY}, min(event_time) AS first_time FROM clean GROUP BY ALL"""


def retention_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credited install with the exclusive lower bounds of its three retention bands."""
    credited_installs = installs.select_credited_installs(
        tables.events(spark, data_dir)
    )
    return credited_installs.withColumns(bands.band_starts(col("install_time")))


RETENTION_BOUNDARIES_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT * EXCLUDE (scope), install_time + 86400 AS after_24h, install_time + 172800 AS after_48h,
    install_time + 259200 AS after_72h
FROM installs"""


def semi_join_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all normalized events for devices that have an install."""
    events = tables.events(spark, data_dir)
    return installs.filter_to_installed_devices(
        events, installs.build_attribution(events)
    )


SEMI_JOIN_INSTALLED_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT * FROM clean e SEMI JOIN installs i ON {sql.null_safe_join_condition("e", "i", "app_id, device_id")}"""


def join_activity_to_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join activity from any traffic source to the device's install time and source."""
    events = tables.events(spark, data_dir)
    activity = normalize.filter_activity_events(events).select(
        *DEVICE_SOURCE_KEY, "event_time"
    )
    return installs.join_installs(activity, installs.build_attribution(events))


JOIN_ACTIVITY_TO_INSTALL_SQL = f"""
WITH {sql.ACTIVITY_CTES}
SELECT app_id, device_id, network_id, site_id, event_time,
    install_time, install_network_id, install_site_id
FROM activity"""


def join_same_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select return events: activity with the same network and site as the device's install."""
    events = tables.events(spark, data_dir)
    return installs.get_return_events(events, installs.build_attribution(events))


JOIN_SAME_SOURCE_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT app_id, device_id, network_id, site_id, event_time, install_time
FROM returns WHERE age IS NOT NULL"""


def assign_retention_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a retention band to each return event."""
    return join_same_source(spark, data_dir).withColumn(
        "band", bands.band(installs.seconds_since_install())
    )


ASSIGN_RETENTION_BAND_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT app_id, device_id, network_id, site_id, event_time, install_time, {sql.BAND} AS band
FROM returns WHERE age IS NOT NULL"""


def retention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three retention flags for every credited install, retained or not."""
    return retention.compute_install_flags(tables.events(spark, data_dir))


RETENTION_FLAGS_SQL = RETENTION_INCREMENTAL_SQL


def filter_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs with at least one flag set: the main job's result before it is written."""
    return retention.retained(retention_flags(spark, data_dir)).drop("install_time")


FILTER_RETAINED_SQL = INSTALL_RETENTION_SQL


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained devices sorted by app and device, with nulls encoded as the string `NULL`."""
    return normalize.encode_nulls(filter_retained(spark, data_dir)).orderBy(*DEVICE_KEY)


SORT_BY_KEY_SQL = f"""
WITH {sql.ATTRIBUTION_CTES}
SELECT {sql.NULL_ENCODED_RETENTION_FIELDS} FROM outcomes WHERE mask > 0 ORDER BY 1, 2"""


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the organic probe with up to twenty arbitrary events from the log's first day."""
    return probe_organic(spark, data_dir).limit(MAX_EXAMPLES_PER_PROBE)


def retention_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the fact table's retention flags into a bitmask, which is null if any flag is null."""
    return retention.flags_to_mask(tables.read_facts(spark, data_dir))


RETENTION_MASK_SQL = f"""
SELECT * EXCLUDE (ret_24h, ret_48h, ret_72h), {sql.MASK} AS mask FROM fact_user_retention"""


def fill_null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null event fields in the log with the sentinel string `NULL`."""
    return normalize.encode_nulls(tables.read_event_log(spark, data_dir))


FILL_NULL_SENTINEL_SQL = (
    "SELECT COALESCE(COLUMNS(* EXCLUDE (d)), 'NULL'), d FROM attribution"
)


def concat_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fact table row as a tab-separated result line."""
    line_col = text.join_fields(*map(col, RETENTION_FIELDS))
    return tables.read_facts(spark, data_dir).select(line_col.alias("line_text"))


CONCAT_FIELDS_SQL = """
SELECT concat_ws(chr(9), UNPACK(
    COALESCE(CAST(COLUMNS(* EXCLUDE (user_id_type)) AS VARCHAR), 'NULL'))) AS line_text
FROM fact_user_retention"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first seven fields of each result line as strings; missing fields are null."""
    lines = tables.read(spark, data_dir, "result_lines")
    field_cols = (
        get("fields", index).alias(name) for index, name in enumerate(RETENTION_FIELDS)
    )
    return lines.withColumn("fields", text.split_fields("line_text")).select(
        "line_id", *field_cols
    )


SPLIT_FIELDS_SQL = f"""
WITH {sql.RESULT_LINE_CTES}
SELECT line_id, f[1] AS app_id, f[2] AS device_id, f[3] AS network_id, f[4] AS site_id,
    f[5] AS ret_24h, f[6] AS ret_48h, f[7] AS ret_72h
FROM judged"""


def sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all normalized events as TSV and read them back."""
    events = tables.events(spark, data_dir)
    path = new_scratch_path(spark, "text")
    tsv.write_tsv(events, path)
    return tsv.read_tsv(spark, path, events.schema)


SINK_TSV_SQL = f"WITH {sql.CLEAN_CTE} SELECT * FROM clean"


def table_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fact table's schema and rows into a new table and read it back."""
    return clone_table(
        tables.read_facts(spark, data_dir), new_scratch_path(spark, "table")
    ).read()


TABLE_INSERT_SELECT_SQL = "SELECT * FROM fact_user_retention"


def table_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a clone of the fact table after deleting rows whose `site_id` is the string `NULL`."""
    table = clone_table(
        tables.read_facts(spark, data_dir), new_scratch_path(spark, "table")
    )
    table.delete_where(col("site_id") == text.NULL_TEXT)
    return table.read()


TABLE_DELETE_WHERE_SQL = (
    "SELECT * FROM fact_user_retention WHERE site_id IS DISTINCT FROM 'NULL'"
)


def table_drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a clone of the fact table after dropping `user_id_type`."""
    table = clone_table(
        tables.read_facts(spark, data_dir), new_scratch_path(spark, "table")
    )
    table.drop_column("user_id_type")
    return table.read()


TABLE_DROP_COLUMN_SQL = f"SELECT {sql.RETENTION_FIELDS} FROM fact_user_retention"
