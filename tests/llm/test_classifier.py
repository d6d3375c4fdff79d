"""Test the subword classifier on held-out documents."""

import random

import numpy as np
import pytest

from comeback.llm import queries
from comeback.llm.classifier import TrainingConfig, classify, fit_classifier
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(10)
CLASSES = ("ka", "dr", "ou")
LABEL_SCHEMA = "doc_id long, label int"
TRAINING_CONFIG = TrainingConfig(
    classes=3,
    bucket_bits=12,
    max_examples=80,
    examples_per_shard=40,
    min_steps_per_epoch=500,
)
TEXTS = [generate_text(RNG, 30, CLASSES[n % 3]) for n in range(120)]


def fit(spark, partitions):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*TEXTS, *EDGE_CASE_TEXTS])
    ).repartition(partitions)
    labels = [(n, n % 3) for n in range(len(TEXTS) + 2)]
    edge_case_labels = [(0, 0), (1, 2), (2, None), (3, 7), (None, 1), (10_000, 1)]
    return fit_classifier(
        docs_df,
        make_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
        TRAINING_CONFIG,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, partitions=1)


def probabilities(spark, model, texts):
    rows = collect_sorted(
        classify(with_conflicting_columns(make_documents_df(spark, texts)), model)
    )
    return np.array([row.probabilities for row in rows])


def test_classifies_unseen_words_by_subwords(spark, model):
    unseen_words = ["".join(generate_text(RNG, 30, lang).split()) for lang in CLASSES]
    assert probabilities(spark, model, unseen_words).argmax(axis=1).tolist() == [
        0,
        1,
        2,
    ]


def test_classifies_long_text_without_truncation(spark, model):
    text = generate_text(RNG, 5_000, "ka") * 40 + generate_text(RNG, 5_000, "dr") * 120
    assert probabilities(spark, model, [text]).argmax() == 1


def test_edge_case_and_duplicate_texts_get_valid_probabilities(spark, model):
    probs = probabilities(spark, model, EDGE_CASE_TEXTS * 2)
    assert probs.sum(axis=1) == pytest.approx(1)
    assert (probs[: len(EDGE_CASE_TEXTS)] == probs[len(EDGE_CASE_TEXTS) :]).all()
    assert (probs[0] == probs[1]).all()


def test_training_does_not_depend_on_partitioning(spark, model):
    assert (fit(spark, partitions=5).embeddings == model.embeddings).all()


def test_empty_input_yields_uniform_model_and_no_predictions(spark, model):
    untrained_model = fit_classifier(
        make_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert probabilities(spark, untrained_model, ["kato"]).tolist() == [[0.5, 0.5]]
    assert classify(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir).where("held_out")
    results = scores_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert results.predicted[results.quality == 1].mean() > 0.95
    assert results.predicted[results.quality == 0].mean() < 0.15
