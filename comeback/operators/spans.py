"""Daily spans: the first and last event time per key and UTC day.

A band is at least 24 hours wide, so it cannot lie strictly between two times on the same day. If any
of a day's events falls in a band, that day's first or last event does too. The daily minimum and
maximum therefore determine band membership exactly, *for any anchor time*.

This makes retention cheap to compute. Spans are aggregated map-side before the anchor is known, each
key has at most one per day regardless of event volume, and merging spans from separate batches is
order-independent and idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from comeback.functions.bands import band_bit
from comeback.functions.times import epoch_day

SPAN_DAY = "span_day"


def build_daily_spans(
    events: DataFrame, keys: Sequence[str], **time_exprs: Column
) -> DataFrame:
    """Aggregate each named time expression into `first_<name>` and `last_<name>` per key and day.

    Events without an event time are grouped under a null day so their key is preserved.
    """
    bound_aggs = [
        agg_fn(time_expr).alias(f"{prefix}_{name}")
        for name, time_expr in time_exprs.items()
        for prefix, agg_fn in (("first", F.min), ("last", F.max))
    ]
    return events.groupBy(*keys, epoch_day(col("event_time")).alias(SPAN_DAY)).agg(
        *bound_aggs
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans from multiple batches into one per key and day."""
    bound_cols = [
        name for name in spans.columns if name.startswith(("first_", "last_"))
    ]
    return spans.groupBy(
        *(name for name in spans.columns if name not in bound_cols)
    ).agg(
        *(
            (F.min if name.startswith("first_") else F.max)(name).alias(name)
            for name in bound_cols
        )
    )


def span_bitmask(
    anchor_col: str, bit_fn: Callable[[Column], Column] = band_bit
) -> Column:
    """Return the bitmask for the offsets of `first_seen` and `last_seen` from `anchor_col`."""
    first_bit, last_bit = (
        bit_fn(col(name) - col(anchor_col)) for name in ("first_seen", "last_seen")
    )
    return first_bit.bitwiseOR(last_bit)
