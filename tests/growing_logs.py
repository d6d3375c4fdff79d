"""Synthetic event logs in two sizes, for measuring how a query's peak task memory scales."""

from comeback.queries.tables import SCHEMAS
from tests.builders import write_parquet

LOG_SIZES = (60_000, 480_000)


def write(spark, data_dir, num_rows: int) -> str:
    spark.range(num_rows, numPartitions=num_rows // 15_000).selectExpr(
        "repeat('app', 100) AS app_id",
        "string(NULL) AS network_id",
        "string(NULL) AS site_id",
        "md5(string(id div 2)) AS ios_ifa",
        "string(NULL) AS android_id",
        "string(NULL) AS open_udid",
        "'open' AS event_name",
        "'use' AS event_type",
        "if(id % 2 = 0, 'install', NULL) AS event_annotation",
        "string(1396310400 + id % 8 * 90000) AS timestamp",
        "date_add(DATE '2014-04-01', int(id % 8)) AS d",
    ).write.parquet(f"{data_dir}/attribution.parquet")
    for name in ("fact_user_retention", "device_lookups"):
        write_parquet(data_dir / f"{name}.parquet", [], SCHEMAS[name])
    return str(data_dir)
