"""Spark tuning settings. The library works in any session; these never affect its results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let AQE skip both sorts with a shuffled hash join when each build partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Arrow batch limit for Python workers. Spark's 10,000-row limit is too high when rows hold files.
PYTHON_BATCH_BYTES = 8 * 2**20
# On-disk input size for a task that buffers all its rows. Events are about 20x larger in memory.
TASK_INPUT_BYTES = 8 * 2**20

# Shuffle data is less compact than Parquet, so the per-task byte limit is scaled by this factor.
_SHUFFLE_FACTOR = 2
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` to unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset config keys."""
    applied_keys = _set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_exceeded_limits(
    spark: SparkSession, limits: Mapping[str, int]
) -> dict[str, int]:
    """Return the entries of `limits` (in bytes) that the session's current settings exceed."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: limit
        for key, limit in limits.items()
        if to_bytes(spark.conf.get(key)) > limit
    }


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches sent to Python workers at `PYTHON_BATCH_BYTES`."""
    limits = {"spark.sql.execution.arrow.maxBytesPerBatch": PYTHON_BATCH_BYTES}
    with _override_conf(spark, _get_exceeded_limits(spark, limits)):
        yield


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Temporarily limit partition sizes so that each task can buffer all its rows in memory.

    Spark's defaults suit tasks that stream or aggregate rows. This reduces the size of input splits
    and AQE-coalesced partitions, and ensures enough shuffle partitions for `input_bytes`. Settings
    that already produce smaller tasks are left unchanged.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_INPUT_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_FACTOR
        * TASK_INPUT_BYTES,
    }
    overrides = _get_exceeded_limits(spark, limits)
    num_partitions = ceil(input_bytes / TASK_INPUT_BYTES)
    if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS)):
        overrides[_SHUFFLE_PARTITIONS] = num_partitions
    with _override_conf(spark, overrides), small_python_batches(spark):
        yield


def estimate_partition_count(spark: SparkSession, input_bytes: int) -> int:
    """Estimate how many partitions `input_bytes` needs for each to fit in memory.

    The result is at least the session's shuffle partition count.
    """
    return max(
        ceil(input_bytes / TASK_INPUT_BYTES), int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )


def get_stateful_batch_bytes(spark: SparkSession) -> int:
    """Return a batch size that keeps tasks small given a stateful stream's fixed partitioning."""
    return TASK_INPUT_BYTES * int(spark.conf.get(_SHUFFLE_PARTITIONS)) // 2


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings`, using `RECOMMENDED_SETTINGS` for unset keys."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    _set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark
