"""Estimate network reach over any date range from compact precomputed sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType, StringType, StructType

from comeback.operators import sketches
from comeback.operators.normalize import normalize_events
from comeback.schema import DAY_COLUMN
from comeback.sources.day_folders import read_day_partitions, write_day_partitions

_SKETCH_SCHEMA = (
    StructType()
    .add("network_id", StringType())
    .add("sketch", BinaryType())
    .add(DAY_COLUMN, DateType())
)


def store_network_sketches(log: DataFrame, sketch_path: str) -> None:
    """Write one device sketch per network and day, preserving partitions for days not in `log`."""
    daily_sketches = sketches.build_daily_device_sketches(
        normalize_events(log), "network_id"
    )
    write_day_partitions(daily_sketches, sketch_path)


def estimate_network_reach(
    spark: SparkSession, sketch_path: str, range_days: int = 8
) -> DataFrame:
    """Estimate distinct devices per network over `range_days` from each day, without reading the log."""
    daily_sketches = read_day_partitions(spark, sketch_path, _SKETCH_SCHEMA)
    return sketches.estimate_rolling_devices(daily_sketches, "network_id", range_days)
