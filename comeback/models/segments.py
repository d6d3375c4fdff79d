"""Engagement segments: k-means over the volume, frequency and variety of a device's app usage.

Centroids are initialized from equal-sized buckets ordered by usage. That makes runs deterministic,
and the result can only improve on the initial split. MLlib's k-means accepts no initial centroids,
and its own initialization favours outliers, which would waste segments on single placeholder devices.
"""

import json
import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    floor,
    from_json,
    lit,
    log1p,
    transform,
    when,
)

from comeback.operators.normalize import filter_with_device_id
from comeback.operators.ordering import add_global_row_number
from comeback.schema import DAY_COLUMN, DEVICE_KEY
from comeback.workspace import checkpoint

logger = logging.getLogger(__name__)

USAGE = ("event_count", "day_count", "name_count")

# The centroids have converged once an iteration would reassign at most this fraction of devices.
SETTLED_SHARE = 0.015
MAX_STEPS = 100


def aggregate_device_usage(events: DataFrame) -> DataFrame:
    """Count events, distinct days and distinct event names per app and identified device."""
    return (
        filter_with_device_id(events)
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("event_count"),
            count_distinct(DAY_COLUMN).alias("day_count"),
            count_distinct("event_name").alias("name_count"),
        )
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    # A single array literal lets Spark reuse its generated code when the centroids change.
    centroid_array = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (log1p(name) - centroid[axis]) ** 2 for axis, name in enumerate(USAGE)
        )

    return transform(centroid_array, squared_distance)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_segment_totals(
    points: DataFrame, segment: Column, previous: Column, size: int
) -> np.ndarray:
    """Return each segment's device count, count reassigned since `previous` and log-usage sums."""
    weight = col("count")
    rows = (
        points.withColumns({"segment": segment, "previous": previous})
        .groupBy("segment")
        .agg(
            F.sum(weight),
            F.sum(when(col("segment") != col("previous"), weight).otherwise(0)),
            *(F.sum(weight * log1p(name)) for name in USAGE),
        )
        .collect()
    )
    totals = np.zeros((size, 2 + len(USAGE)))
    for segment_id, *values in rows:
        totals[segment_id] = values
    return totals


def _update_centroids(points: DataFrame, totals: np.ndarray) -> np.ndarray:
    """Return the segment means, reseeding empty segments at the point farthest from the others."""
    is_populated = totals[:, 0] > 0
    centroids = totals[:, 2:] / np.maximum(totals[:, :1], 1)
    for segment_id in np.flatnonzero(~is_populated):
        distance = array_min(_squared_distances(centroids[is_populated]))
        centroids[segment_id] = np.log1p(
            points.orderBy(distance.desc(), *USAGE).select(*USAGE).first()
        )
        is_populated[segment_id] = True
    return centroids


def segment_devices(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return `aggregate_device_usage` with a `segment`, numbered from lowest to highest usage."""
    usage = add_global_row_number(aggregate_device_usage(events), USAGE, "position")
    device_count = usage.count()
    if not device_count:
        return usage.drop("position").withColumn("segment", lit(0))
    initial_segment = floor((col("position") - 1) * num_segments / device_count).alias(
        "start"
    )
    # Devices with equal usage form one weighted point, so iteration cost does not grow with them.
    points = checkpoint(usage.groupBy(*USAGE, initial_segment).count())

    centroids = _update_centroids(
        points,
        _compute_segment_totals(points, col("start"), col("start"), num_segments),
    )
    assignment = _nearest_centroid(centroids)
    totals = _compute_segment_totals(points, assignment, assignment, num_segments)
    for _ in range(MAX_STEPS):
        next_centroids = _update_centroids(points, totals)
        next_assignment = _nearest_centroid(next_centroids)
        next_totals = _compute_segment_totals(
            points, next_assignment, assignment, num_segments
        )
        fills_empty_segment = np.count_nonzero(next_totals[:, 0]) > np.count_nonzero(
            totals[:, 0]
        )
        if (
            next_totals[:, 1].sum() <= SETTLED_SHARE * device_count
            and not fills_empty_segment
        ):
            break
        centroids = next_centroids
        assignment = next_assignment
        totals = next_totals
    else:
        logger.warning("The segments have not converged in %d steps", MAX_STEPS)
    sorted_centroids = centroids[np.argsort(centroids.sum(axis=1))]
    return usage.drop("position").withColumn(
        "segment", _nearest_centroid(sorted_centroids)
    )
