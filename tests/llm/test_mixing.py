"""Test Poisson resampling against the expected distribution and target source weights."""

from collections import Counter
from math import exp, factorial

import pytest
from pyspark.sql.functions import col, length, lit, when

from comeback.llm.mixing import mix_sources, compute_sampling_rates
from tests.builders import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with three sources of 16,000, 4,000 and 1,000 equal-length documents."""
    source = when(col("id") < 16_000, "web").when(col("id") < 20_000, "books")
    columns = {"doc_id": col("id"), "text": lit("text"), "source": source}
    return spark.range(21_000).withColumns(columns).drop("id")


def test_default_weights_are_proportional_to_sqrt_of_source_size(corpus):
    rates = {
        row.source: (row.target_share, row.rate)
        for row in compute_sampling_rates(corpus).collect()
    }
    expected = {"web": (4 / 7, 0.75), "books": (2 / 7, 1.5), None: (1 / 7, 3)}
    assert rates == {source: pytest.approx(pair) for source, pair in expected.items()}


def test_copy_counts_follow_poisson_distribution_and_match_weights(corpus):
    mixed = mix_sources(corpus, {"web": 1, None: 3, "absent": 5}, epochs=2).toPandas()
    assert Counter(mixed.source) == pytest.approx(
        {"web": 10_500, None: 31_500}, rel=0.03
    )
    assert not mixed.duplicated(["doc_id", "copy"]).any()
    assert (mixed.groupby("doc_id").doc_id.transform("size") == mixed.n_copies).all()
    rate = 10_500 / 16_000
    copy_histogram = Counter(Counter(mixed.doc_id[mixed.source == "web"]).values())
    for count in (1, 2, 3):
        probability = exp(-rate) * rate**count / factorial(count)
        assert copy_histogram[count] == pytest.approx(16_000 * probability, rel=0.12)


def test_global_shuffle_is_seeded_and_independent_of_partitioning(
    corpus, settings, without_broadcasts
):
    baseline = (
        mix_sources(with_conflicting_columns(corpus))
        .select("doc_id", "shuffle_key")
        .toPandas()
    )
    assert baseline.shuffle_key.is_monotonic_increasing
    assert abs(baseline.doc_id.corr(baseline.shuffle_key)) < 0.03
    settings({"spark.sql.shuffle.partitions": "3"})
    assert mix_sources(corpus.repartition(5)).toPandas().doc_id.equals(baseline.doc_id)
    assert not mix_sources(corpus, seed=1).toPandas().doc_id.equals(baseline.doc_id)


def test_handles_large_sampling_rates_and_edge_case_rows(spark):
    rows = [
        (1, "x" * 2_000_000, "ka", "long"),
        (None,) * 4,
        *[(2, "", None, "empty")] * 2,
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    mixed_df = mix_sources(
        docs_df, {"long": 998, None: 1, "empty": 1}, epochs=5, annotate=False
    )
    assert mixed_df.dtypes == docs_df.dtypes
    counts = dict(mixed_df.groupBy(length("text")).count().collect())
    assert counts[2_000_000] > 0
    assert (counts[None], counts[0]) == pytest.approx((10_000, 10_000), rel=0.06)


def test_duplicate_rows_get_independent_copy_counts_and_shuffle_keys(
    spark, without_broadcasts
):
    mixed = mix_sources(
        make_df(spark, [(2, "", None, "web")] * 2, DOCUMENT_SCHEMA), epochs=500
    ).toPandas()
    copy_counts = mixed.n_copies[mixed["copy"] == 0]
    assert (
        copy_counts.nunique() == 2
        and copy_counts.sum() == len(mixed) == mixed.shuffle_key.nunique()
    )


def test_empty_input_or_zero_weight_returns_no_rows_and_negative_weight_raises(
    spark, corpus
):
    assert mix_sources(make_documents_df(spark, [])).collect() == []
    assert mix_sources(corpus, {"web": 0}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus, {"web": -1})
