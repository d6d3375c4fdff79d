"""Test the similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from comeback.llm import chosen_path, near_duplicates, queries
from comeback.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from comeback.llm.shingles import SIGNATURE_BYTES
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def cluster_by_brute_force(texts):
    def extract_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        return {" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {
            ""
        }

    shingle_sets, components = list(map(extract_shingles, texts)), list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (
            len(a) + len(b) - overlap
        ):
            min_label, max_label = sorted((components[i], components[j]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(components)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_matches_brute_force_on_edge_cases_transitive_chains_and_threshold_pairs(spark):
    rng = random.Random(8)
    long_text = generate_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("TWO\twords", "Été", "été", "a a a a a", "a a a a a a a"),
        # A Jaccard similarity of 75/100 meets the threshold; 74/99 does not.
        *(
            make_numbered_words(0, 104),
            make_numbered_words(0, 79),
            make_numbered_words(200, 303),
            make_numbered_words(200, 278),
        ),
        *(
            make_numbered_words(1_000 + shift, 1_104 + shift)
            for shift in range(100, -1, -10)
        ),
        *(
            long_text,
            apply_random_edits(rng, long_text, 2_000),
            long_text[: len(long_text) // 2],
        ),
    ]
    clusters_df = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert_same_rows(clusters_df, cluster_by_brute_force(texts))


@pytest.mark.parametrize("growth", [chosen_path.LEAF_GROWTH, 100])
def test_splits_skewed_nodes_without_losing_matches(spark, monkeypatch, growth):
    rng = random.Random(9)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    shared_passage_texts = [f"{passage} {generate_text(rng, 120)}" for _ in range(200)]
    edited_copies = [
        apply_random_edits(rng, original, rng.choice([1, 1, 2, 3, 4, 6]))
        for _ in range(250)
    ]
    texts = [
        *shared_passage_texts,
        *edited_copies,
        *(apply_random_edits(rng, text, 4) for text in shared_passage_texts[:40]),
        *[original] * 200,
    ]
    max_tile_sizes = []
    original_candidate_groups = near_duplicates._candidate_groups

    def spy_candidate_groups(leaves_df, threshold):
        max_tile_sizes.append(
            leaves_df.groupBy("node", "tile").count().agg(F.max("count")).first()[0]
        )
        return original_candidate_groups(leaves_df, threshold)

    monkeypatch.setattr(near_duplicates, "_candidate_groups", spy_candidate_groups)
    monkeypatch.setattr(chosen_path, "LEAF_GROWTH", growth)
    clusters_df = find_near_duplicates(
        make_documents_df(spark, texts), NearDuplicateConfig(leaf_size=40)
    )
    assert_same_rows(clusters_df, cluster_by_brute_force(texts))
    assert max(max_tile_sizes) < 3 * 40


def test_unsplittable_node_terminates_early_and_tiles_cover_all_pairs(spark):
    rows = [(7, n, n, bytes(SIGNATURE_BYTES)) for n in range(30)]
    members_df = make_df(
        spark, rows, "node long, doc_id long, label long, signature binary"
    )
    grouped_leaves = chosen_path.assign_leaves(
        members_df, threshold=0.75, leaf_size=10
    ).groupBy("node", "tile")
    tiles = [
        sorted(row[2]) for row in grouped_leaves.agg(collect_list("doc_id")).collect()
    ]
    candidate_pairs = {pair for tile in tiles for pair in combinations(tile, 2)}
    assert candidate_pairs == set(combinations(range(30), 2))
    assert max(map(len, tiles)) < 30 and len(tiles) <= 48


def test_keeps_one_row_per_cluster_and_preserves_schema(spark, without_broadcasts):
    text = make_numbered_words(0, 100)
    expected = [
        (1, text, None, None),
        (3, None, "ka", "a"),
        (4, "", "ka", "a"),
        (None, text, "", ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [*expected, expected[0], (2, make_numbered_words(1, 100), "ka", "b")],
            DOCUMENT_SCHEMA,
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert chosen_path.count_root_tokens(0.75, 0.9) < chosen_path.count_root_tokens(
        0.75, 0.999
    )
    assert chosen_path.count_root_tokens(1, 0.999) == 1
    with pytest.raises(ValueError, match="recall"):
        NearDuplicateConfig(recall=1)


def test_matches_brute_force_on_sample_corpus(spark, medium_dir):
    docs = sorted(queries.read_table(spark, medium_dir, "documents").collect())
    expected = cluster_by_brute_force([doc.text for doc in docs])
    doc_ids = [doc.doc_id for doc in docs]
    expected = [
        (doc_ids[n], size, doc_ids[label], is_canonical)
        for n, size, label, is_canonical in expected
    ]
    assert_same_rows(queries.near_duplicate_components(spark, medium_dir), expected)
