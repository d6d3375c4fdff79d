"""Update results incrementally as the log grows, without reprocessing earlier batches.

A tracker stores the daily spans of all processed events. Each batch adds its own spans, and only the
affected keys are recomputed and upserted. A key's result changes monotonically (to a later install
or an earlier first event, then to more flags), so the greater of two stored rows is the current one.
Batches may therefore arrive out of order, overlap, or be replayed.

Spans are bucketed by key hash. A batch reads only the affected buckets and filters them to its keys
with a bitmap, so the lookup does not shuffle the stored spans.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from comeback.operators import recurrence, retention
from comeback.operators.installs import INSTALL_ORDER
from comeback.operators.keyed import order_sort_keys
from comeback.operators.normalize import normalize_events
from comeback.operators.spans import merge_spans
from comeback.schema import (
    DAY_COLUMN,
    DEVICE_KEY,
    DEVICE_SOURCE_KEY,
    EVENT_KEY,
    EVENT_SCHEMA,
    FLAGS,
    create_empty_df,
)
from comeback.session import estimate_partition_count
from comeback.sources import files
from comeback.sources.day_folders import (
    DayRange,
    DaySet,
    day_partition_path,
    list_partition_days,
)
from comeback.sources.event_log import read_log
from comeback.sources.versioned import MergeKey, CommitMarkers, VersionedTable
from comeback.workspace import cached

# Bucket count for a new tracker. For a large log, use about one bucket per gigabyte of spans.
NUM_BUCKETS_CONF_KEY = "spark.comeback.tracker.buckets"
DEFAULT_NUM_BUCKETS = 16

# Number of hash slots for keys, which limits the bitmap of affected slots to about two million words.
_NUM_SLOTS = 2**27


class IncrementalTracker(ABC):
    """Maintains a keyed result table at `path`, with its span state in `<path>/spans`."""

    span_keys: Sequence[str]

    def __init__(self, spark: SparkSession, path: str, key: MergeKey) -> None:
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self._spans = VersionedTable(spark, f"{path}/spans")
        if not self.table.exists():
            empty_spans = self._to_spans(
                normalize_events(create_empty_df(spark, EVENT_SCHEMA))
            )
            self.table.create(self._evaluate(empty_spans).schema, key=key)

    @abstractmethod
    def _to_spans(self, events: DataFrame) -> DataFrame:
        """Aggregate events into daily spans by `span_keys`."""

    @abstractmethod
    def _evaluate(self, spans: DataFrame) -> DataFrame:
        """Compute result rows from the complete span history of a set of keys."""

    def _compact(self, spans: DataFrame) -> DataFrame:
        """Compact spans without changing the current results or those of any later batch."""
        return merge_spans(spans)

    def apply(self, log: DataFrame, markers: CommitMarkers | None = None) -> None:
        """Process a batch of log rows, committing `markers` together with the updated results."""
        if num_buckets := self._spans.marks().get("buckets"):
            self.table.upsert(
                self._evaluate(self._history(self._deliver(log, num_buckets))), markers
            )
        else:
            num_buckets = int(
                self.spark.conf.get(NUM_BUCKETS_CONF_KEY, str(DEFAULT_NUM_BUCKETS))
            )
            self._apply_first(log, num_buckets, markers)

    def _apply_first(
        self, log: DataFrame, num_buckets: int, markers: CommitMarkers | None
    ) -> None:
        """Process the initial batch, which needs no history lookup."""
        self.table.upsert(self._evaluate(self._deliver(log, num_buckets)), markers)

    def _deliver(self, log: DataFrame, num_buckets: int) -> DataFrame:
        """Add the spans of `log` to the span table and return the written rows."""
        spans = self._with_buckets(self._to_spans(normalize_events(log)), num_buckets)
        return self._store(_rebalance_by_bucket(spans), num_buckets)

    def _slot(self) -> Column:
        return pmod(xxhash64(*self.span_keys), lit(_NUM_SLOTS)).cast("int")

    def _with_buckets(self, spans: DataFrame, num_buckets: int) -> DataFrame:
        return spans.withColumns(
            {"slot": self._slot(), "bucket": self._slot() % num_buckets}
        )

    def _store(self, spans: DataFrame, num_buckets: int) -> DataFrame:
        self._spans.create(spans.schema, partition_by=["bucket"])
        return self._spans.upsert(
            spans,
            {"buckets": num_buckets},
            lambda existing: _rebalance_by_bucket(self._compact(existing)),
        )

    def _history(self, batch_spans: DataFrame) -> DataFrame:
        """Read all stored spans for the batch's keys. Hash collisions only recompute extra keys."""
        affected_buckets = [
            bucket for (bucket,) in batch_spans.select("bucket").distinct().collect()
        ]
        word_index = shiftright("slot", 6)
        bit_mask = expr("shiftleft(1L, slot % 64)")
        bitmap = batch_spans.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        is_affected = (word_index == col("word")) & (
            col("bits").bitwiseAND(bit_mask) != 0
        )
        candidate_spans = self._spans.read().where(col("bucket").isin(affected_buckets))
        return candidate_spans.join(broadcast(bitmap), is_affected, "left_semi")

    def catch_up(self, log_path: str, day_ranges: Iterable[DayRange]) -> None:
        """Process days that are new or have changed size since last applied, one batch per range."""
        for days in day_ranges:
            applied_markers, sizes = self.table.marks(), _get_partition_sizes(
                self.spark, log_path, days
            )
            if pending := {
                day: n
                for day, n in sizes.items()
                if applied_markers.get(f"day {day}") != n
            }:
                markers = {f"day {day}": size for day, size in pending.items()}
                self.apply(read_log(self.spark, log_path, DaySet(pending)), markers)


def _rebalance_by_bucket(spans: DataFrame) -> DataFrame:
    return spans.hint("rebalance", "bucket").sortWithinPartitions("bucket", "slot")


def _get_partition_sizes(
    spark: SparkSession, log_path: str, days: DayRange
) -> dict[date, int]:
    """Return the size of each day in `days` present in the log: bytes if partitioned, otherwise rows."""
    if partition_days := list_partition_days(spark, log_path):
        return {
            d: files.total_bytes(spark, day_partition_path(log_path, d))
            for d in partition_days
            if d in days
        }
    return dict(read_log(spark, log_path, days).groupBy(DAY_COLUMN).count().collect())


class RetentionTracker(IncrementalTracker):
    """Tracks install retention, updating it for late-arriving events and reinstalls.

    With `retained_only`, a device is removed from the table when a newer install has no flags set.
    """

    span_keys = DEVICE_SOURCE_KEY

    def __init__(
        self, spark: SparkSession, path: str, retained_only: bool = False
    ) -> None:
        delete_condition = f"{' + '.join(FLAGS)} = 0" if retained_only else "false"
        super().__init__(
            spark,
            path,
            MergeKey(DEVICE_KEY, (*INSTALL_ORDER, *FLAGS), delete_condition),
        )

    def _to_spans(self, events: DataFrame) -> DataFrame:
        return retention.source_spans(events)

    def _evaluate(self, spans: DataFrame) -> DataFrame:
        return retention.mask_to_flags(retention.compute_install_masks(spans))

    def _compact(self, spans: DataFrame) -> DataFrame:
        return retention.filter_spans_since_install(merge_spans(spans))

    def installs(self) -> DataFrame:
        """Return each device's latest install with its time, source and retention flags."""
        return self.table.read(with_removed=True)

    def retained(self) -> DataFrame:
        """Return devices with at least one retention flag set."""
        return retention.retained(self.installs()).drop("install_time")


class RecurrenceTracker(IncrementalTracker):
    """Tracks recurrence masks, updating them when an earlier first event arrives late."""

    span_keys = EVENT_KEY

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, MergeKey(EVENT_KEY, ("-first_time", "mask")))

    def _to_spans(self, events: DataFrame) -> DataFrame:
        return recurrence.kind_spans(events)

    def _evaluate(self, spans: DataFrame) -> DataFrame:
        return recurrence.compute_recurrence_masks(spans)

    def _apply_first(
        self, log: DataFrame, num_buckets: int, markers: CommitMarkers | None
    ) -> None:
        """Repartition the initial spans once for both the bucketed write and the mask computation."""
        min_partitions = estimate_partition_count(
            self.spark, files.estimated_input_bytes(log)
        )
        # Round up to a multiple of the bucket count so each partition holds whole keys from one bucket.
        num_partitions = num_buckets * ceil(min_partitions / num_buckets)
        spans = self._to_spans(normalize_events(log)).repartitionById(
            num_partitions, self._slot()
        )
        spans = self._with_buckets(spans, num_buckets)
        with cached(
            spans.sortWithinPartitions("slot", *order_sort_keys(EVENT_KEY))
        ) as sorted_spans:
            self._store(sorted_spans, num_buckets)
            self.table.upsert(
                recurrence.compute_recurrence_masks(sorted_spans, sorted_by=["slot"]),
                markers,
            )

    def masks(self) -> DataFrame:
        """Return the recurrence mask for each event key."""
        return self.table.read().drop("first_time")
