"""Shared DuckDB expressions and CTEs used by the queries' SQL statements."""

EVENT_FIELDS = """app_id, network_id, site_id, ios_ifa, android_id, open_udid,
    event_name, event_type, event_annotation, timestamp"""
EVENT_KEY = "app_id, network_id, device_id, event_name, event_type, event_annotation"
RETENTION_FIELDS = "app_id, device_id, network_id, site_id, ret_24h, ret_48h, ret_72h"

DEVICE_ID = "NULLIF(COALESCE(ios_ifa, android_id, open_udid), 'NULL')"
EVENT_TIME = """CASE WHEN regexp_full_match(left(timestamp, 10), '[+-]?[0-9]+')
    THEN CAST(left(timestamp, 10) AS BIGINT) END"""
LAST_DAY = "(SELECT max(d) FROM attribution)"


def utc_date(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({epoch_seconds} / 86400) AS INT))"


def is_real_identifier(expr: str) -> str:
    return f"({expr} <> 'NULL' AND NOT regexp_full_match({expr}, '[0-]*'))"


def null_safe_join_condition(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality join condition on the comma-separated `columns`."""
    join_keys = (name.strip() for name in columns.split(","))
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


CLEAN_COLUMNS = f"""
    NULLIF(app_id, 'NULL') AS app_id, {DEVICE_ID} AS device_id,
    NULLIF(network_id, 'NULL') AS network_id, NULLIF(site_id, 'NULL') AS site_id,
    NULLIF(event_name, 'NULL') AS event_name, NULLIF(event_type, 'NULL') AS event_type,
    NULLIF(event_annotation, 'NULL') AS event_annotation, {EVENT_TIME} AS event_time,
    event_annotation IS NOT DISTINCT FROM 'install' AS is_install, d"""
CLEAN_CTE = f"clean AS (SELECT {CLEAN_COLUMNS} FROM attribution)"

BAND = """CASE WHEN age < 0 THEN -1 WHEN age <= 86400 THEN 0 WHEN age <= 172800 THEN 1
    WHEN age <= 259200 THEN 2 WHEN age > 259200 THEN 3 END"""
FLAGS = """
    max(CASE WHEN age > 86400 AND age <= 172800 THEN 1 ELSE 0 END) AS ret_24h,
    max(CASE WHEN age > 172800 AND age <= 259200 THEN 1 ELSE 0 END) AS ret_48h,
    max(CASE WHEN age > 259200 THEN 1 ELSE 0 END) AS ret_72h"""
MASK = "4 * ret_24h + 2 * ret_48h + ret_72h"

# Requires a `seen` table of normalized events. Attribution is computed separately per `scope`.
SCOPED_ATTRIBUTION_CTES = f"""
installs AS (
    SELECT scope, app_id, device_id, event_time AS install_time, network_id, site_id
    FROM seen WHERE is_install AND event_time <> 0
    QUALIFY row_number() OVER (PARTITION BY scope, app_id, device_id
        ORDER BY event_time DESC, network_id DESC NULLS LAST, site_id DESC NULLS LAST) = 1),
returns AS (
    SELECT i.*, e.event_name, e.event_time, e.event_time - i.install_time AS age
    FROM installs i LEFT JOIN (FROM seen WHERE NOT is_install AND event_time IS NOT NULL) e
        ON {null_safe_join_condition("i", "e", "scope, app_id, device_id, network_id, site_id")}),
outcomes AS (
    SELECT scope, app_id, device_id, install_time, network_id, site_id, {FLAGS},
        {MASK} AS mask, max(age) AS last_age
    FROM returns GROUP BY scope, app_id, device_id, install_time, network_id, site_id)"""

# Defines `installs`, `returns` (one null-age row for an install with no returns) and `outcomes`.
ATTRIBUTION_CTES = (
    f"{CLEAN_CTE}, seen AS (SELECT 0 AS scope, * FROM clean), {SCOPED_ATTRIBUTION_CTES}"
)

# Timestamped non-install events from any source, joined to the device's install.
ACTIVITY_CTES = f"""{ATTRIBUTION_CTES},
activity AS (
    SELECT e.*, i.install_time, i.network_id AS install_network_id, i.site_id AS install_site_id,
        e.event_time - i.install_time AS age
    FROM clean e JOIN installs i ON {null_safe_join_condition("e", "i", "app_id, device_id")}
    WHERE NOT e.is_install AND e.event_time IS NOT NULL)"""

RECURRENCE_CTES = f"""{CLEAN_CTE},
aged AS (
    SELECT *, min(event_time) OVER (PARTITION BY {EVENT_KEY}) AS first_time,
        event_time - first_time AS age
    FROM clean),
recurrence AS (SELECT {EVENT_KEY}, {FLAGS}, {MASK} AS mask FROM aged GROUP BY {EVENT_KEY})"""

PROBE_COUNTS = """
    count(*) AS event_count,
    count(*) FILTER (COALESCE(ios_ifa, android_id, open_udid) IS NULL) AS missing_device,
    count(*) FILTER (network_id IS NULL) AS organic,
    count(site_id) FILTER (network_id IS NULL) AS site_without_network,
    count(network_id) FILTER (site_id IS NULL) AS network_without_site,
    count(COALESCE(network_id, site_id)) FILTER (event_annotation IS NULL)
        AS source_outside_install"""

# Expects the event log to be aliased as `e` and the lookup requests as `r`.
LOOKUP_JOIN_CONDITION = """e.network_id IS NULL AND e.app_id = r.app_id
    AND r.device_id IN (e.ios_ifa, e.android_id, e.open_udid)"""

RESULT_LINE_CTES = """
judged AS (
    SELECT *, string_split(line_text, chr(9)) AS f, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN len(f) < 7 THEN 'too_few_fields'
        WHEN len(f) > 7 THEN 'too_many_fields'
        WHEN NOT list_has_all(['0', '1'], f[5:7]) THEN 'bad_flag' END AS reason
    FROM result_lines),
valid AS (
    SELECT f[1] AS app_id, f[2] AS device_id, f[3] AS network_id, f[4] AS site_id,
        CAST(f[5] AS INT) AS ret_24h, CAST(f[6] AS INT) AS ret_48h, CAST(f[7] AS INT) AS ret_72h,
        run_day, line_id
    FROM judged WHERE reason IS NULL)"""
IS_LATEST_LINE = """
    row_number() OVER (PARTITION BY app_id, device_id ORDER BY run_day DESC, line_id DESC) = 1"""

NULL_PARSED_COLUMNS = """* REPLACE (
    NULLIF(app_id, 'NULL') AS app_id, NULLIF(device_id, 'NULL') AS device_id,
    NULLIF(network_id, 'NULL') AS network_id, NULLIF(site_id, 'NULL') AS site_id)"""
NULL_ENCODED_RETENTION_FIELDS = """
    COALESCE(app_id, 'NULL') AS app_id, COALESCE(device_id, 'NULL') AS device_id,
    COALESCE(network_id, 'NULL') AS network_id, COALESCE(site_id, 'NULL') AS site_id,
    ret_24h, ret_48h, ret_72h"""
