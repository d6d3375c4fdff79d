"""Test broadcast limits, skew handling and deterministic recomputation after shuffle loss."""

from itertools import islice

import pytest
from pyspark.sql.functions import col, count

from comeback.llm.frames import (
    MAX_BROADCAST_BYTES_KEY,
    join_with_auto_broadcast,
    estimate_size_bytes,
)
from comeback.llm.mixing import mix_sources
from comeback.llm.packing import pack_documents
from comeback.llm.page_archives import build_page_chunks
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import largest_partition_share, with_conflicting_columns

NUM_ROWS = 60_000


def collect_with_shuffle_loss(df):
    """Collect `df` one partition at a time, simulating the loss of all shuffle output halfway."""
    row_iterator = df.toLocalIterator()
    rows = list(islice(row_iterator, NUM_ROWS // 2))
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return [*rows, *row_iterator]


@pytest.fixture
def skewed(spark, as_if_large):
    """Return documents of which half share the same text and source."""
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'the same text', repeat(concat(id, ' '), int(id % 7))) AS text",
        "if(id % 2 = 0, 'hot', string(id % 50)) AS source",
    )


def test_lookup_is_broadcast_only_within_size_limit(skewed, settings):
    lookup = skewed.groupBy("source").agg(count("*").alias("documents"))
    for headroom_bytes in (0, -1):
        settings(
            {MAX_BROADCAST_BYTES_KEY: str(estimate_size_bytes(lookup) + headroom_bytes)}
        )
        joined = join_with_auto_broadcast(
            with_conflicting_columns(skewed), lookup, ["source"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (
            headroom_bytes == 0
        )
        assert largest_partition_share(joined) < 0.3


def test_mixing_and_revisit_records_avoid_partition_skew(skewed, without_broadcasts):
    assert largest_partition_share(mix_sources(skewed, {"hot": 1})) < 0.2
    assert (
        largest_partition_share(
            build_page_chunks(skewed.toDF("page_id", "html", "url"))
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "operator",
    [mix_sources, lambda docs: pack_documents(docs, 16, 2, documents_per_shard=15_000)],
    ids=["mixing", "packing"],
)
def test_results_are_deterministic_after_shuffle_loss(skewed, operator):
    assert_same_rows(
        collect_with_shuffle_loss(operator(skewed.repartition(5, "doc_id"))),
        operator(skewed),
    )


def test_packing_duplicate_ids_is_deterministic_after_shuffle_loss(skewed):
    docs = skewed.withColumn("doc_id", col("doc_id") % 10)
    actual, expected = (
        pack_documents(docs, 16, 2, documents_per_shard=15_000) for _ in range(2)
    )
    assert_same_rows(collect_with_shuffle_loss(actual), expected)
