"""Register and read day-partitioned tables in the Spark catalog."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comeback.schema import DAY_COLUMN, require_columns
from comeback.sources.day_folders import DayRange


def register_day_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create or refresh the external table `name` over the Parquet day partitions at `path`."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toNullable().toDDL()}) "
        f"USING parquet PARTITIONED BY ({DAY_COLUMN}) LOCATION :path",
        args={"name": name, "path": path},
    )
    spark.catalog.recoverPartitions(name)


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the storage location of table `name`, or None if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    metadata_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
    )
    return json.loads(metadata_df.first()[0])["location"]


def read_day_table(
    spark: SparkSession, name: str, *ranges: DayRange, required: Iterable[str] = ()
) -> DataFrame:
    """Read a table's rows in any of `ranges`. Other partitions are pruned without being listed."""
    if not spark.catalog.tableExists(name):
        raise LookupError(f"There is no table named {name}")
    df = spark.table(name)
    require_columns(df.columns, (DAY_COLUMN, *required), f"The table {name}")
    return df.where(reduce(or_, (day_range.condition() for day_range in ranges)))
