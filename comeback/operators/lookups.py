"""Look up requested devices in the raw event log.

A row matches a request if it is organic, belongs to the request's app, and contains the requested
value in *any* identifier field. Strings are compared exactly, and nulls never match.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
)

from comeback.functions.devices import identifiers
from comeback.operators.keyed import join_lookup
from comeback.operators.probes import probe
from comeback.schema import DAY_COLUMN, DEVICE_KEY, IDENTIFIER_FIELDS
from comeback.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 64


def filter_device_events(
    event_log: DataFrame, app_id: str, device_id: str
) -> DataFrame:
    """Return the rows that match a single request."""
    matches_device = reduce(or_, (col(name) == device_id for name in IDENTIFIER_FIELDS))
    return probe(event_log, "organic").where((col("app_id") == app_id) & matches_device)


def count_device_events(event_log: DataFrame, app_id: str, device_id: str) -> DataFrame:
    """Return one row with the `event_count` for a single request, or 0 if nothing matches."""
    return filter_device_events(event_log, app_id, device_id).agg(
        count("*").alias("event_count")
    )


class DeviceLookup:
    """Batch lookup for a table of `(lookup_id, app_id, device_id)` requests.

    The table's size is estimated once. A small table is broadcast to avoid shuffling the log; a
    large one uses shuffle joins, with the same results.
    """

    def __init__(
        self, requests: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self._requests = requests.select("lookup_id", *DEVICE_KEY)
        self._devices = requests.select(*DEVICE_KEY).dropna().distinct()
        row_bytes = octet_length(concat_ws("", *DEVICE_KEY)) + _ROW_OVERHEAD_BYTES
        self._is_small = (
            requests.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= max_broadcast_bytes

    def events(self, event_log: DataFrame) -> DataFrame:
        """Return the log rows that match any request, unchanged and without adding duplicates."""
        return self._filter(
            probe(event_log, "organic"), IDENTIFIER_FIELDS, requested=True
        )

    def others(
        self, df: DataFrame, id_fields: Sequence[str] = IDENTIFIER_FIELDS
    ) -> DataFrame:
        """Return the rows, organic or not, whose `id_fields` match no request for their app."""
        return self._filter(df, id_fields, requested=False)

    def _filter(
        self, df: DataFrame, id_fields: Sequence[str], requested: bool
    ) -> DataFrame:
        if self._is_small:
            flagged = df
            for name in id_fields:
                requested_ids = self._devices.toDF("app_id", name).withColumn(
                    f"{name}_named", lit(True)
                )
                flagged = flagged.join(
                    broadcast(requested_ids), ["app_id", name], "left"
                )
            is_match = coalesce(*(f"{name}_named" for name in id_fields), lit(False))
            return flagged.where(is_match == requested).select(*df.columns)
        # Find the matching identifier combinations first, so the full rows are shuffled only once.
        keys = ["app_id", *id_fields]
        exploded_ids = (
            df.select(*keys).distinct().withColumn("held", explode(array(*id_fields)))
        )
        exploded_ids = checkpoint(exploded_ids.dropna(subset="held"))
        requested_ids = self._devices.toDF("app_id", "held")
        matched_keys = join_lookup(
            exploded_ids, requested_ids, requested_ids.columns, "left_semi"
        ).select(*keys)
        return join_lookup(
            df, matched_keys, keys, "left_semi" if requested else "left_anti"
        )

    def _sightings(self, event_log: DataFrame) -> DataFrame:
        """Explode rows that may match a request into `(app_id, device_id, d)` per identifier."""
        candidates = probe(event_log, "organic").where(col("app_id").isNotNull())
        candidates = candidates.select(
            "app_id", explode(identifiers()).alias("device_id"), DAY_COLUMN
        )
        if self._is_small:
            return candidates.join(
                broadcast(self._devices), list(DEVICE_KEY), "left_semi"
            )
        return candidates

    def daily_counts(self, event_log: DataFrame) -> DataFrame:
        """Return the `event_count` for each `lookup_id` and day with a match.

        Rows are pre-aggregated by device before the join to limit skew from hot identifiers.
        """
        counts = (
            self._sightings(event_log)
            .groupBy(*DEVICE_KEY, DAY_COLUMN)
            .agg(count("*").alias("event_count"))
        )
        if self._is_small:
            return (
                broadcast(self._requests)
                .join(counts, list(DEVICE_KEY))
                .drop(*DEVICE_KEY)
            )
        return join_lookup(self._requests, counts, DEVICE_KEY).drop(*DEVICE_KEY)

    def counts(self, event_log: DataFrame) -> DataFrame:
        """Return every request with the `event_count`, `first_day` and `last_day` of its matches."""
        device_counts = (
            self._sightings(event_log)
            .groupBy(*DEVICE_KEY)
            .agg(
                count("*").alias("event_count"),
                F.min(DAY_COLUMN).alias("first_day"),
                F.max(DAY_COLUMN).alias("last_day"),
            )
        )
        if self._is_small:
            # Safe to broadcast: only requested devices were counted, so at most one row per request.
            request_counts = self._requests.join(
                broadcast(device_counts), list(DEVICE_KEY), "left"
            )
        else:
            request_counts = join_lookup(
                self._requests, device_counts, DEVICE_KEY, "left"
            )
        return request_counts.drop(*DEVICE_KEY).fillna(0, ["event_count"])
