"""Test language models against a reference Kneser-Ney implementation and held-out documents."""

import random
import re
from collections import Counter
from math import log2

import pyarrow as pa
import pytest

from comeback.llm import queries
from comeback.llm.language import (
    compute_cross_entropies,
    drop_unknown_languages,
    fit_languages,
    identify_languages,
)
from comeback.llm.quality_rules import drop_low_quality
from comeback.workspace import checkpoint
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(3)
KNOWN_LANGUAGES = ("dr", "ka", "ou")
TRAINING_DOCS = [
    (n, generate_text(RNG, 80, lang), lang, None)
    for n, lang in enumerate(KNOWN_LANGUAGES * 40)
]


def extract_four_grams(text):
    symbols = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[n : n + 4] for n in range(len(symbols) - 3)]


def reference_cross_entropy(training_texts, text, discount=0.75):
    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_four_grams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        successor_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return sum(-log2(probability(ngram)) for ngram in extract_four_grams(text)) / len(
        extract_four_grams(text)
    )


@pytest.fixture(scope="module")
def models(spark):
    edge_case_rows = [
        (None, None, "ka", None),
        (None, "", "void", None),
        (None, "unlabelled", None, None),
    ]
    return fit_languages(
        with_conflicting_columns(
            make_df(spark, TRAINING_DOCS + edge_case_rows, DOCUMENT_SCHEMA)
        )
    )


def test_cross_entropies_match_interpolated_kneser_ney(models):
    texts = [
        generate_text(RNG, 8, "ka"),
        "X",
        "Quement, 12 VERUNG… жи!",
        generate_text(RNG, 8, "dr"),
    ]
    assert tuple(models.tables) == KNOWN_LANGUAGES
    entropies, _ = compute_cross_entropies(models.tables, pa.array(texts))
    for lang, actual in zip(KNOWN_LANGUAGES, entropies.T, strict=True):
        training_texts = [row[1] for row in TRAINING_DOCS if row[2] == lang]
        assert actual == pytest.approx(
            [reference_cross_entropy(training_texts, t) for t in texts], rel=1e-5
        )


def test_known_languages_are_accepted_and_others_rejected(spark, models):
    texts = [generate_text(RNG, 40, lang) for lang in (*KNOWN_LANGUAGES, "zh")] + [
        "qxzv jjpw fffg " * 20
    ]
    rows = collect_sorted(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, texts)), models
        )
    )
    assert [row.lang_pred for row in rows[:3]] == list(KNOWN_LANGUAGES)
    assert [row.accepted for row in rows] == [True] * 3 + [False] * 2
    assert all(row.lang_pred in KNOWN_LANGUAGES and 0 <= row.score <= 1 for row in rows)


def test_scores_long_text_without_truncation(spark, models):
    text = generate_text(RNG, 5_000, "ka") * 40 + generate_text(RNG, 5_000, "dr") * 80
    assert (
        identify_languages(make_documents_df(spark, [text]), models).first().lang_pred
        == "dr"
    )


def test_texts_without_letters_are_undetermined(spark, models):
    docs_df = make_documents_df(
        spark, [None, "", "12 + 34 🙂", "\N{COMBINING ACUTE ACCENT}"]
    )
    rows = identify_languages(docs_df, models).collect()
    assert {row[1:] for row in rows} == {("und", 0, None, False)}


def test_filter_fills_missing_languages_and_scores_each_text_once(spark, models):
    text = generate_text(RNG, 40, "ou")
    rows = [*[(1, text, None, "a")] * 2, (None, text, "ka", None), (2, None, "ka", "a")]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [*rows, (3, generate_text(RNG, 40, "zh"), "ka", "a")],
            DOCUMENT_SCHEMA,
        )
    )
    filtered_df = drop_unknown_languages(docs_df, models)
    assert filtered_df.dtypes == docs_df.dtypes
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        filtered_df.select("doc_id", "lang"), [(1, "ou"), (1, "ou"), (None, "ka")]
    )


def test_pruned_models_respect_max_ngrams_and_break_ties_by_name(spark):
    duplicated_rows = [
        (*row[:2], row[2] + suffix, None)
        for row in TRAINING_DOCS[:9]
        for suffix in ("", "2")
    ]
    pruned_models = fit_languages(
        make_df(spark, duplicated_rows, DOCUMENT_SCHEMA), max_ngrams=300
    )
    assert (
        270 < sum(len(ngrams[0]) for ngrams, _ in pruned_models.tables.values()) <= 300
    )
    assert (
        identify_languages(
            make_documents_df(spark, [generate_text(RNG, 50)]), pruned_models
        )
        .first()
        .lang_pred
        == "ka"
    )


def test_pruning_logs_retained_and_total_ngram_counts(spark, caplog):
    docs_df = make_df(spark, TRAINING_DOCS[:9], DOCUMENT_SCHEMA)
    full_models = fit_languages(docs_df)
    assert "n-grams" not in caplog.text
    pruned_models = fit_languages(docs_df, max_ngrams=300)
    retained_count, total_count = (
        sum(len(ngrams[0]) for ngrams, _ in m.tables.values())
        for m in (pruned_models, full_models)
    )
    assert (
        f"language models keep {retained_count} of {total_count} n-grams" in caplog.text
    )


def test_empty_input_yields_no_predictions_and_untrained_models(spark, models):
    empty_df = make_documents_df(spark, [])
    assert identify_languages(empty_df, models).collect() == []
    untrained_models = fit_languages(empty_df)
    assert (
        identify_languages(make_documents_df(spark, ["kato"]), untrained_models)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = queries.document_languages(spark, medium_dir).where("held_out")
    results = held_out_df.join(docs_df, "doc_id").toPandas()
    assert (results.lang == results.lang_pred).mean() > 0.98
    assert results.accepted.mean() > 0.99


@pytest.fixture(scope="module")
def clean_sample(spark, medium_dir):
    return checkpoint(
        drop_low_quality(queries.read_table(spark, medium_dir, "documents"))
    )


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_rejects_unseen_language_with_same_script(clean_sample, unlearned):
    other_models = fit_languages(clean_sample.where(clean_sample.lang != unlearned))
    results = (
        identify_languages(clean_sample, other_models)
        .join(clean_sample, "doc_id")
        .toPandas()
    )
    assert results.accepted[results.lang == unlearned].mean() < 0.05
    assert results.accepted[results.lang != unlearned].mean() > 0.98
