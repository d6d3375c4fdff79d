"""Tests that bound the size of query plans and intermediate results."""

import random

from comeback.llm.chosen_path import count_root_tokens
from comeback.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from comeback.llm.quality_rules import assess_quality, drop_low_quality
from tests.llm.corpus import make_documents_df, generate_text
from tests.usage import recorded


def test_quality_filter_plan_size_is_comparable_to_assessment(spark):
    docs = make_documents_df(
        spark, [generate_text(random.Random(seed), 80) for seed in range(60)]
    )
    with recorded(spark) as assess_usage:
        kept_count = sum(row.kept for row in assess_quality(docs).collect())
    with recorded(spark) as filter_usage:
        assert drop_low_quality(docs).count() == kept_count
    assert max(map(len, filter_usage.plans)) < 2 * max(map(len, assess_usage.plans))


def test_cluster_lookup_join_emits_one_row_per_near_duplicate(spark):
    text = generate_text(random.Random(1), 200)
    docs = make_documents_df(spark, [f"{text} ending{i}" for i in range(60)])
    with recorded(spark, nodes="LeftOuter") as usage:
        rows = find_near_duplicates(docs, NearDuplicateConfig(leaf_size=20)).collect()
    assert [row.component_id for row in rows] == [0] * 60
    assert max(usage.node_rows) == 60


def test_near_duplicate_cluster_adds_no_extra_pass_over_roots(spark):
    text = generate_text(random.Random(1), 200)
    config = NearDuplicateConfig(leaf_size=20)
    near_duplicates = [f"{text} ending{i}" for i in range(60)]
    unique_texts = [generate_text(random.Random(seed), 200) for seed in range(2, 42)]
    with recorded(spark, nodes="posexplode(roots") as usage:
        rows = sorted(
            find_near_duplicates(
                make_documents_df(spark, near_duplicates + unique_texts), config
            ).collect()
        )
    assert [row.component_id for row in rows] == [0] * 60 + list(range(60, 100))
    # Expect two passes: one to count each node's members, and one to assign the sets that share a node.
    assert sum(usage.node_rows) == 2 * 100 * count_root_tokens(
        config.threshold, config.recall
    )
