"""Test that skew-handling operators return exact results and produce the expected query plans."""

import random
from fractions import Fraction
from itertools import groupby, islice, pairwise
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from comeback.operators import installs, ordering
from comeback.operators.components import connected_components
from comeback.operators.keyed import (
    detect_hot_keys,
    join_lookup,
    join_on_keys,
    with_aggregates,
)
from comeback.operators.lookups import DeviceLookup
from comeback.operators.recurrence import event_recurrence, kind_spans
from comeback.operators.retention import install_retention, source_spans
from comeback.operators.spans import merge_spans
from comeback.queries import tables
from comeback.queries.catalogue import QUERIES
from tests.builders import (
    DAY,
    START_EPOCH_SECONDS,
    make_normalized_df,
    make_event,
    make_df,
)
from tests.compare import assert_same_rows, get_physical_plan

NUM_ROWS = 60_000


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Skewed data: half the rows are duplicates with a null key and a quarter share another key."""
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 0 ELSE id % 1000 END AS key",
        "CASE WHEN id % 2 = 0 THEN 5 ELSE nullif(id % 777, 3) END AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = make_df(
        spark, [(None, "x"), (None, "y"), (3, "z"), (4, "unused")], "key long, y string"
    )

    def count_joined_rows(join_fn):
        joined_df = join_fn(skewed, lookup_df, ["key"], how)
        return joined_df.groupBy(*joined_df.columns).count()

    assert_same_rows(count_joined_rows(join_lookup), count_joined_rows(join_on_keys))


def test_salted_join_distributes_duplicate_rows_across_partitions(as_if_large, skewed):
    lookup_df = skewed.groupBy("key").count()
    assert largest_partition_share(join_on_keys(skewed, lookup_df, ["key"])) >= 0.5
    assert largest_partition_share(join_lookup(skewed, lookup_df, ["key"])) < 0.3


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: join_lookup(df, df.groupBy("key").count(), ["key"]),
        lambda df: ordering.add_row_number_by_key(df, ["key"], ["value"], "n"),
    ],
    ids=["salted join", "numbering"],
)
def test_result_is_unchanged_when_shuffle_output_is_lost_midway(
    spark, as_if_large, skewed, operator
):
    result_df = operator(skewed.repartition(5, "value"))
    row_iterator = result_df.toLocalIterator()
    rows = list(islice(row_iterator, NUM_ROWS // 2))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows([*rows, *row_iterator], operator(skewed))


def test_salted_join_supports_dotted_names_and_map_columns(spark, skewed):
    df = skewed.withColumns({"with.dot": lit(1), "tags": create_map(lit(1), lit(2))})
    assert (
        join_lookup(df, make_df(spark, [(None,)], "key long"), ["key"]).count()
        == NUM_ROWS // 2
    )


def test_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        join_lookup(skewed, make_df(spark, [(0,)], "key int"), ["key"])


def test_uniform_keys_are_not_salted(spark):
    assert detect_hot_keys(spark.range(NUM_ROWS), ["id"]) is None


def test_with_aggregates_matches_window_function(as_if_large, skewed):
    result_df = with_aggregates(skewed, ["key"], total=F.sum("value"))
    expected = F.sum("value").over(Window.partitionBy("key"))
    assert_same_rows(result_df, skewed.withColumn("total", expected))
    assert largest_partition_share(result_df) < 0.1


def test_row_number_by_key_matches_window_function(as_if_large, skewed):
    expected = row_number().over(Window.partitionBy("key").orderBy("value"))
    numbered_df = ordering.add_row_number_by_key(skewed, ["key"], ["value"], "n")
    assert_same_rows(numbered_df, skewed.withColumn("n", expected))
    assert largest_partition_share(numbered_df) < 0.2


def test_global_row_number_handles_empty_input(spark):
    assert ordering.add_global_row_number(spark.range(0), ["id"], "n").count() == 0


@pytest.fixture
def times():
    """Distinct timestamps per key, a few per day, including some before the Unix epoch."""
    rng = random.Random(1)
    seconds = range(-3 * DAY, 20 * DAY, DAY // 8)
    return [
        (key, time)
        for key in ("a", "b", None)
        for time in sorted(rng.sample(seconds, 60))
    ]


def test_with_next_row_crosses_day_boundaries(spark, times):
    expected = [
        (key, time, next_time)
        for key, group in groupby(times, lambda row: row[0])
        for time, next_time in pairwise([*(time for _, time in group), None])
    ]
    result_df = ordering.with_next_row(
        make_df(spark, times, "key string, t long"), ["key"], "t"
    )
    assert_same_rows(result_df.select("key", "t", "next.t"), expected)


def test_forward_asof_join_matches_brute_force_search(spark, times):
    left = [*times[::3], *((key, time + 1) for key, time in times[::7]), ("unseen", 0)]
    expected = [
        (
            key,
            left_time,
            min((t for k, t in times if k == key and t > left_time), default=None),
        )
        for key, left_time in left
    ]
    left, right = (
        make_df(spark, rows, "key string, t long") for rows in (left, times * 2)
    )
    assert_same_rows(
        ordering.forward_asof_join(left, right, ["key"], "t", "found"), expected
    )


def test_exact_quantiles_match_nearest_rank_method(spark, times):
    rows = times + times[:70] + [("single", 4)]
    probabilities = {"low": Fraction(1, 10), "half": Fraction(1, 2), "all": Fraction(1)}
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for k, value in rows if k == key)
        quantiles = (values[ceil(p * len(values)) - 1] for p in probabilities.values())
        expected.append((key, len(values), *quantiles))
    durations_df = make_df(spark, rows, "key string, t long")
    assert_same_rows(
        ordering.exact_quantiles(durations_df, ["key"], "t", probabilities), expected
    )


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(2)
    nodes = [f"n{number}" for number in rng.sample(range(10**6), 3_000)]
    chain = nodes[:1_200]
    star = nodes[1_200:2_400]
    cycle = nodes[2_400:2_500]
    rest = nodes[2_500:]
    pairs = [rest[start : start + 2] for start in range(0, len(rest), 2)]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += map(tuple, pairs * 2)
    rng.shuffle(edges)

    labels_df = connected_components(
        make_df(spark, edges, "a string, b string").repartition(12), 200
    )

    components = {}
    for node, component in labels_df.collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, cycle, *pairs])
    )
    assert all(component in members for component, members in components.items())


def test_device_lookup_results_match_with_and_without_broadcast(
    spark, odd_dir, as_if_large
):
    log_df = tables.read_event_log(spark, odd_dir)
    requests_df = tables.read(spark, odd_dir, "device_lookups")
    broadcast_lookup = DeviceLookup(requests_df)
    shuffle_lookup = DeviceLookup(requests_df, max_broadcast_bytes=0)
    assert "Broadcast" in get_physical_plan(broadcast_lookup.events(log_df))
    assert "Broadcast" not in get_physical_plan(
        shuffle_lookup.events(log_df)
    ) + get_physical_plan(shuffle_lookup.counts(log_df))
    assert_same_rows(shuffle_lookup.events(log_df), broadcast_lookup.events(log_df))
    assert_same_rows(shuffle_lookup.counts(log_df), broadcast_lookup.counts(log_df))


def test_install_attribution_detects_hot_keys_without_extra_scan(spark, as_if_large):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    events_df = spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "'app' AS app_id",
        "if(id % 2 = 0, NULL, string(id % 5000)) AS device_id",
        "string(id % 3) AS network_id",
        "string(NULL) AS site_id",
        "'open' AS event_name",
        "id < 4000 AS is_install",
        "id AS event_time",
    )
    assert_same_rows(
        installs.build_attribution(events_df).installs,
        installs.select_credited_installs(events_df),
    )
    joined_df = installs.activity_with_install(
        events_df.mapInArrow(count_rows, events_df.schema)
    )
    assert largest_partition_share(joined_df) < 0.3
    assert rows_scanned.value == 2 * NUM_ROWS


def test_source_spans_aggregates_events_to_one_span_per_device_per_day(spark):
    seconds = explode(
        sequence(lit(START_EPOCH_SECONDS), lit(START_EPOCH_SECONDS + 3 * DAY - 1))
    )
    assert (
        source_spans(
            make_normalized_df(spark, [make_event(0)]).withColumn("event_time", seconds)
        ).count()
        == 3
    )


@pytest.mark.parametrize("to_spans", [source_spans, kind_spans])
def test_merged_spans_of_overlapping_batches_match_full_recompute(
    spark, odd_dir, to_spans
):
    events_df = tables.events(spark, odd_dir)
    early_df, late_df = (
        to_spans(events_df.where(predicate))
        for predicate in ("day(d) < 25", "day(d) > 21")
    )
    assert_same_rows(merge_spans(early_df.unionByName(late_df)), to_spans(events_df))


@pytest.mark.parametrize(
    "job, unread", [(install_retention, "event_name"), (event_recurrence, "site_id")]
)
def test_main_jobs_scan_once_and_partially_aggregate_before_shuffle(
    spark, small_dir, job, unread
):
    plan = get_physical_plan(job(tables.events(spark, small_dir)))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not any(
        term in plan for term in ("Join", "Python", "SinglePartition", unread)
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("probe_organic", "IsNull(network_id)"),
        ("probe_network_without_site", "GreaterThanOrEqual(d,2014-04-02)"),
        ("count_device_events", "LessThanOrEqual(d,2014-05-20)"),
        ("pick_install", "EqualNullSafe(event_annotation,install)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, settings, name, pushed):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert pushed in get_physical_plan(QUERIES[name](spark, small_dir))
