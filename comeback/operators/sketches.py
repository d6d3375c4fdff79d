"""Approximate aggregations using mergeable sketches, for when a device-level shuffle is too costly."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from comeback.operators import installs
from comeback.operators.normalize import filter_with_device_id
from comeback.schema import DAY_COLUMN, IDENTIFIER_FIELDS

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error under 1%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
AGE_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Number of groups used to pre-aggregate per-task frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def build_daily_device_sketches(events: DataFrame, key: str) -> DataFrame:
    """Build a HyperLogLog `sketch` of device IDs per `key` value and day partition."""
    # Hash the ID first: the sketch skips empty strings, which must count as a device.
    sketch = hll_sketch_agg(xxhash64("device_id"), HLL_PRECISION)
    return (
        filter_with_device_id(events)
        .groupBy(key, DAY_COLUMN)
        .agg(sketch.alias("sketch"))
    )


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_devices")


def estimate_daily_and_total_devices(sketches: DataFrame, key: str) -> DataFrame:
    """Estimate distinct devices per key and day, plus a per-key total with a null `d`."""
    return sketches.groupingSets([[key, DAY_COLUMN], [key]], key, DAY_COLUMN).agg(
        _merged_estimate()
    )


def estimate_rolling_devices(
    sketches: DataFrame, key: str, range_days: int
) -> DataFrame:
    """Estimate distinct devices per key in the `range_days` window starting on each day with a sketch."""
    return (
        sketches.withColumn("offset", explode(sequence(lit(0), lit(range_days - 1))))
        .groupBy(key, date_sub(DAY_COLUMN, "offset").alias(DAY_COLUMN))
        .agg(_merged_estimate(), F.min("offset").alias("offset"))
        .where(col("offset") == 0)
        .drop("offset")
    )


def estimate_activity_age_quantiles(events: DataFrame) -> DataFrame:
    """Count return events per app and estimate quantiles of their seconds since install."""
    age = installs.seconds_since_install()
    quantiles = percentile_approx(age, list(AGE_QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        installs.get_return_events(events, installs.build_attribution(events))
        .where(age >= 0)
        .groupBy("app_id")
        .agg(count("*").alias("return_count"), quantiles.alias("ages"))
        .withColumns(
            {name: col("ages")[index] for index, name in enumerate(AGE_QUANTILES)}
        )
        .drop("ages")
    )


def find_frequent_identifiers(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the values of each identifier field that occur in at least `min_share` of the rows.

    The count error is below a quarter of `min_share` and the reporting threshold is three quarters
    of it, so no value at `min_share` is missed and none below half of it is returned. Only sketches
    are shuffled.
    """
    # Tracking k items bounds the error by 2.7 / k of the rows.
    max_tracked = ceil(12 / min_share)
    max_reported = ceil(2 / min_share) + 1

    def approx_top_k(phase: str, column: Column, size: int) -> Column:
        return call_function(f"approx_top_k_{phase}", column, lit(size))

    sketches = (
        approx_top_k("accumulate", col(name), max_tracked).alias(name)
        for name in IDENTIFIER_FIELDS
    )
    merged_sketch = approx_top_k("combine", col("sketch"), max_tracked)
    return (
        log.withColumn("group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy("group")
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(IDENTIFIER_FIELDS), "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "rows",
            "field_name",
            inline(approx_top_k("estimate", col("sketch"), max_reported)),
        )
        .where(
            col("item").isNotNull() & (col("count") >= col("rows") * min_share * 0.75)
        )
        .select(
            "field_name",
            col("item").alias("id_value"),
            col("count").alias("approx_count"),
        )
    )
