"""Datasets partitioned as `<root>/d=yyyy-MM-dd/`, which are read and reprocessed by day."""

import logging
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import StructType

from comeback.operators.keyed import hashable_columns
from comeback.schema import DAY_COLUMN
from comeback.session import small_tasks
from comeback.sources import files

logger = logging.getLogger(__name__)

REPLACED_DIR = "_replaced"
MIN_SLICES_PER_DAY = 4

_SLICE_COLUMN = "_slice"
_DAY_PARTITION_PATTERN = re.compile(rf"{DAY_COLUMN}=(\d{{4}}-\d\d-\d\d)")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def single(cls, day: date) -> "DayRange":
        return cls(day, day)

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def condition(self) -> Column:
        """Return the partition filter on `d` for these days."""
        return expr(f"{DAY_COLUMN} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")


class DaySet(frozenset[date]):
    """A set of days, not necessarily consecutive."""

    def condition(self) -> Column:
        """Return the partition filter on `d` for these days."""
        return col(DAY_COLUMN).isin(sorted(self))


Days = DayRange | DaySet


def day_partition_path(root: str, day: date) -> str:
    return f"{root}/{DAY_COLUMN}={day.isoformat()}"


def list_partition_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted days that have a partition directory under `root`."""
    matches = map(_DAY_PARTITION_PATTERN.fullmatch, files.list_names(spark, root))
    return [date.fromisoformat(match[1]) for match in matches if match]


def collect_distinct_days(df: DataFrame, column: str = DAY_COLUMN) -> list[date]:
    """Return the sorted distinct days in `df`. Dates are low-cardinality, so collecting is safe."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


@contextmanager
def replacing_days(
    spark: SparkSession, root: str, days: Iterable[date] = ()
) -> Iterator[str]:
    """Yield a staging path for day partitions, then swap them into `root`.

    Each of `days` is overwritten even if nothing was staged for it, so an empty rerun leaves no
    stale rows. Other partitions are unchanged. A partition becomes visible only when complete, and
    a failed write changes nothing. Partitions are swapped one at a time: a failed swap is rolled
    back, and earlier days stay published so a restart can resume from them. Overwritten partitions
    are backed up in `_replaced/`, so a mistaken rerun can be undone.
    """
    with files.staging_folder(spark, root) as staging:
        staged_root = f"{staging}/days"
        yield staged_root
        existing = set(list_partition_days(spark, root))
        staged = set(list_partition_days(spark, staged_root))
        backup = f"{root}/{REPLACED_DIR}/{uuid4().hex}"
        for day in sorted(staged.union(days)):
            target = day_partition_path(root, day)
            if day not in staged:
                files.make_folder(spark, day_partition_path(staged_root, day))
            try:
                if day in existing:
                    files.move(spark, target, day_partition_path(backup, day))
                    logger.info("The earlier %s is kept in %s", target, backup)
                files.move(spark, day_partition_path(staged_root, day), target)
            finally:
                if day in existing and not files.exists(spark, target):
                    files.move(spark, day_partition_path(backup, day), target)
            logger.info("Published %s", target)


def repartition_by_day_slice(df: DataFrame) -> DataFrame:
    """Rebalance `df` into tasks of bounded size for a day-partitioned write.

    A write task sorts all its rows by day, and a compressed input split can expand to gigabytes.
    Each day is therefore salted into a few slices, which Spark coalesces or splits further by size.
    This also avoids writing one file per input task and day. Spark cannot split one map task's
    output for a single shuffle partition, so write the result inside `small_tasks`.
    """
    salt = pmod(F.hash(*hashable_columns(df)), lit(MIN_SLICES_PER_DAY))
    return (
        df.withColumn(_SLICE_COLUMN, salt)
        .hint("rebalance", DAY_COLUMN, _SLICE_COLUMN)
        .drop(_SLICE_COLUMN)
    )


def write_day_partitions(df: DataFrame, root: str, days: Iterable[date] = ()) -> None:
    """Write `df` as Parquet partitioned by `d`, overwriting the days in `df` and all of `days`."""
    spark = df.sparkSession
    with small_tasks(spark), replacing_days(spark, root, days) as staging:
        repartition_by_day_slice(df).write.partitionBy(DAY_COLUMN).parquet(staging)


def read_day_partitions(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_day_partitions`, with columns in `schema` order."""
    return spark.read.schema(schema).parquet(root).select(*schema.names)
