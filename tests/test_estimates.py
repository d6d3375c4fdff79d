"""Tests that compare sketch estimates and samples with exact counts."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from comeback.operators import audience, probes
from comeback.operators.sketches import find_frequent_identifiers
from comeback.queries import devices, estimates, quality, steps, tables
from tests.compare import assert_same_rows, to_multiset, connect_duckdb


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact: list[tuple]) -> None:
    estimated = {tuple(key): count for *key, count in estimated.collect()}
    assert estimated.keys() == {tuple(key) for *key, _ in exact}
    for *key, count in exact:
        assert abs(estimated[tuple(key)] - count) <= max(0.03 * count, 1), key


def test_devices_per_app(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(estimates.EXACT_APP_DEVICES_SQL).fetchall()
    assert_close_counts(estimates.approx_active_devices(spark, data_dir), exact)


def test_network_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(estimates.EXACT_NETWORK_REACH_SQL).fetchall()
    reach_df = estimates.approx_network_reach(spark, data_dir)
    assert not any("attribution" in file for file in reach_df.inputFiles())
    assert_close_counts(reach_df, exact)


def test_age_quantiles(spark, data_dir):
    ages_by_app = dict(
        connect_duckdb(data_dir).sql(estimates.SORTED_RETURN_AGES_SQL).fetchall()
    )
    rows = estimates.approx_activity_age_quantiles(spark, data_dir).collect()
    assert {row.app_id: row.return_count for row in rows} == {
        app: len(ages) for app, ages in ages_by_app.items()
    }
    for app, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(ages_by_app[app], value) + 1
            max_rank = bisect_right(ages_by_app[app], value)
            assert min_rank <= max_rank
            assert (
                min_rank - count / 500 - 1
                <= probability * count
                <= max_rank + count / 500 + 1
            )


def test_frequent_identifiers(spark, data_dir, as_if_large):
    row_count = tables.read_event_log(spark, data_dir).count()
    exact = connect_duckdb(data_dir).sql(estimates.IDENTIFIER_COUNTS_SQL).fetchall()
    exact = {(field, value): count for field, value, count in exact}
    frequent_rows = estimates.approx_frequent_identifiers(spark, data_dir).collect()
    assert {row[:2] for row in frequent_rows} >= {
        key for key, n in exact.items() if n >= row_count / 1000
    }
    for field, value, estimate in frequent_rows:
        assert exact[field, value] >= row_count / 2000
        assert abs(estimate - exact[field, value]) <= row_count / 4000


def test_frequent_identifiers_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = spark.range(600_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN 'spread' WHEN id % 2100 = 1 THEN 'rare' "
        "WHEN id <= 601 THEN 'early' ELSE string(id) END AS ios_ifa",
        "string(id) AS android_id",
        "string(NULL) AS open_udid",
    )
    approx_counts = {
        row.id_value: row.approx_count
        for row in find_frequent_identifiers(log_df).collect()
    }
    assert approx_counts == pytest.approx({"spread": 600, "early": 600}, abs=150)
    assert find_frequent_identifiers(log_df.where("ios_ifa = ''")).count() == 0


def test_sample_keeps_all_rows_for_ten_percent_of_devices(spark, medium_dir):
    log_df = tables.read_event_log(spark, medium_dir)
    all_rows = audience.sample_devices(log_df, share=1).collect()
    sampled_rows = devices.sample_device_histories(spark, medium_dir).collect()
    sampled_ids = {row.device_id for row in sampled_rows}
    device_count = len({row.device_id for row in all_rows})
    assert (
        len(all_rows)
        == tables.events(spark, medium_dir).where("device_id IS NOT NULL").count()
    )
    assert abs(len(sampled_ids) - device_count / 10) <= sqrt(device_count)
    assert_same_rows(
        sampled_rows, [row for row in all_rows if row.device_id in sampled_ids]
    )
    organic_df = audience.sample_devices(probes.probe(log_df, "organic").repartition(3))
    assert_same_rows(
        organic_df, [row for row in sampled_rows if row.network_id is None]
    )


@pytest.mark.parametrize("tables_dir", ["odd_dir", "small_dir"])
def test_probe_examples_returns_up_to_twenty_matches_per_probe(
    spark, request, tables_dir
):
    data_dir = request.getfixturevalue(tables_dir)
    examples = quality.probe_examples(spark, data_dir).collect()
    for name in probes.PROBES:
        example_rows = to_multiset(row[1:] for row in examples if row.probe == name)
        matching_rows = to_multiset(
            probes.probe(tables.read_event_log(spark, data_dir), name)
        )
        assert example_rows <= matching_rows
        assert example_rows.total() == min(20, matching_rows.total())


def test_probe_with_limit_returns_twenty_matches(spark, odd_dir):
    limited_rows = to_multiset(steps.limit_rows(spark, odd_dir))
    assert limited_rows <= to_multiset(quality.probe_organic(spark, odd_dir))
    assert limited_rows.total() == 20
