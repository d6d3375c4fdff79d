"""Test key skew where a third of all rows share one `doc_id`, as duplicate rows or null IDs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from comeback.llm import shingles
from comeback.llm.classifier import TrainingConfig, fit_classifier
from comeback.llm.mixing import mix_sources
from comeback.llm.near_duplicates import find_near_duplicates
from comeback.llm.packing import pack_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    largest_partition_share,
    generate_text,
    with_conflicting_columns,
)

NUM_ROWS = 45_000


@pytest.fixture(params=["0", "NULL"], ids=["one id", "no id"])
def flooded(spark, request):
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, {request.param}, id) AS doc_id",
        "if(id % 3 = 0, 'the same text', concat('text ', id)) AS text",
        "'web' AS source",
    )


def with_repeated_id(docs, doc_id, num_copies):
    counts = when(col("doc_id") == doc_id, num_copies).otherwise(1)
    return docs.withColumn("n", explode(sequence(lit(1), counts))).drop("n")


def test_mixing_samples_duplicates_independently_preserving_size_and_balance(flooded):
    mixed = mix_sources(with_conflicting_columns(flooded)).select(
        "doc_id", "shuffle_key"
    )
    rows = mixed.collect()
    assert len(set(rows)) == len(rows) == pytest.approx(NUM_ROWS, rel=0.02)
    assert largest_partition_share(mixed) < 0.15
    rerun = mix_sources(flooded.repartition(5)).select(*mixed.columns)
    assert rerun.collect() == rows


def test_packing_distributes_hot_key_across_shards(flooded):
    packed = pack_documents(flooded, 16, 2, documents_per_shard=NUM_ROWS // 12)
    assert largest_partition_share(packed) < 0.1
    assert packed.count() == NUM_ROWS


def test_shuffled_duplicates_rarely_share_a_sequence(spark):
    duplicates = spark.range(6_000, numPartitions=3).selectExpr(
        "id % 2000 AS doc_id", "' a a' AS text"
    )
    packed = pack_documents(duplicates, 9, 2)
    assert packed.select("sequence_id").distinct().count() == 2_000
    assert packed.select("sequence_id", "doc_id").distinct().count() > 5_900


def test_duplicate_rows_are_compared_with_near_duplicate_only_once(spark, monkeypatch):
    are_similar = shingles.are_similar

    def are_similar_with_size_limit(sets, threshold):
        if len(sets) > 2:
            raise MemoryError(f"{len(sets)} sets met in one group")
        return are_similar(sets, threshold)

    monkeypatch.setattr(shingles, "are_similar", are_similar_with_size_limit)
    text, other_text = (generate_text(random.Random(seed), 100) for seed in (1, 2))
    docs = with_repeated_id(
        make_documents_df(spark, [f"{text} kato", text, other_text]), 1, 500
    )
    counts = find_near_duplicates(docs).groupBy("doc_id", "component_id").count()
    assert_same_rows(counts, [(0, 0, 1), (1, 0, 500), (2, 2, 1)])


def test_duplicate_rows_count_as_one_training_example(spark):
    rng = random.Random(3)
    config = TrainingConfig(bucket_bits=10, epochs=1, min_steps_per_epoch=100)
    docs = make_documents_df(
        spark, [generate_text(rng, 20, ("ka", "dr")[n % 2]) for n in range(20)]
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    baseline_model, skewed_model = (
        fit_classifier(df, labels, config)
        for df in (docs, with_repeated_id(docs, 1, 500))
    )
    np.testing.assert_array_equal(skewed_model.embeddings, baseline_model.embeddings)
