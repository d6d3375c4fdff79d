"""Identity resolution: groups identifiers that co-occur in events into handsets.

Using an event's first identifier splits a handset into several devices whenever it resets or
omits that identifier. These operators detect and merge such devices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, count, explode, lit, when

from comeback.functions.devices import device_id, is_real_identifier, valid_identifiers
from comeback.operators.components import connected_components
from comeback.operators.keyed import join_lookup, with_aggregates
from comeback.operators.normalize import normalize_events
from comeback.schema import IDENTIFIER_FIELDS
from comeback.workspace import checkpoint


def find_identifier_conflicts(log: DataFrame) -> DataFrame:
    """Find identifiers whose events map to multiple device IDs, counting a missing ID as one."""
    return (
        log.groupBy(*IDENTIFIER_FIELDS)
        .count()
        .withColumn("id_value", explode(valid_identifiers()))
        .groupBy("id_value", device_id())
        .agg(F.sum("count").alias("count"))
        .groupBy("id_value")
        .agg(count("*").alias("device_count"), F.sum("count").alias("event_count"))
        .where(col("device_count") > 1)
    )


def _get_identifier_sets(log: DataFrame) -> DataFrame:
    """Return an `ids` array of the valid identifiers in each distinct identifier combination."""
    return (
        log.select(*IDENTIFIER_FIELDS)
        .distinct()
        .select(valid_identifiers().alias("ids"))
    )


def _resolve_linked_handsets(identifier_sets: DataFrame) -> DataFrame:
    """Like `link_identifiers`, but only for identifiers linked to at least one other."""
    edges = identifier_sets.select(
        array_min("ids").alias("a"), explode("ids").alias("b")
    )
    components = connected_components(edges.where("a != b")).withColumnRenamed(
        "node", "id_value"
    )
    return with_aggregates(
        components,
        ["component"],
        handset_id=F.min("id_value"),
        identifier_count=count("*"),
    ).drop("component")


def link_identifiers(log: DataFrame) -> DataFrame:
    """Map every valid identifier to its `handset_id`, the handset's smallest identifier.

    Links are followed transitively, across fields, apps and days.
    """
    identifier_sets = checkpoint(_get_identifier_sets(log))
    all_identifiers = identifier_sets.select(
        explode("ids").alias("id_value")
    ).distinct()
    return all_identifiers.join(
        _resolve_linked_handsets(identifier_sets), "id_value", "left"
    ).select(
        "id_value",
        coalesce("handset_id", "id_value").alias("handset_id"),
        coalesce("identifier_count", lit(1)).alias("identifier_count"),
    )


def normalize_by_handset(log: DataFrame) -> DataFrame:
    """Run `normalize_events` with the handset as `device_id`, dropping rows with no identifier."""
    first_valid_id = coalesce(
        *(when(is_real_identifier(col(name)), col(name)) for name in IDENTIFIER_FIELDS)
    )
    events = normalize_events(
        log.where(first_valid_id.isNotNull()), device=first_valid_id
    )
    handsets = _resolve_linked_handsets(_get_identifier_sets(log)).select(
        col("id_value").alias("device_id"), "handset_id"
    )
    return (
        join_lookup(events, handsets, ["device_id"], "left")
        .withColumn("device_id", coalesce("handset_id", "device_id"))
        .drop("handset_id")
    )
