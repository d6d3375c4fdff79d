"""Test text statistics against brute force, and outlier detection against NumPy and synthetic outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from comeback.llm import queries, robust
from comeback.llm.quality_rules import (
    assess_quality,
    drop_low_quality,
    compute_text_statistics,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def base_statistics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = (n for n, trigram in enumerate(trigrams) if counts[trigram] > 1)
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    stats = len(words), len("".join(words)), len(symbols), len(lines) - len(set(lines))
    return *stats, len(repeated_positions), failed


def make_menu_text(rng):
    return generate_text(rng, 150).replace(" ", " | ")


@pytest.fixture(scope="module")
def assessed(spark):
    """Map each category of synthetic document to its (text, result row) pairs."""
    rng = random.Random(1)
    cases = {
        "clean": [
            (generate_text(rng, rng.randint(60, 400)), "ka", "web") for _ in range(100)
        ],
        "long": [(generate_text(rng, 150_000), "ka", "web")],
        "menus": [(make_menu_text(rng), "ka", "web") for _ in range(15)],
        "flood": [(make_menu_text(rng), "ka", "web")] * 150,
        "shouting": [(generate_text(rng, 200).upper(), "ka", "web")],
        "tables": [(make_menu_text(rng), "dr", "tables") for _ in range(50)],
        "clean without peers": [
            (generate_text(rng, 200), "ka", None),
            (generate_text(rng, 200), None, None),
        ],
        "menu without peers": [(make_menu_text(rng), "ka", "rare")],
        "more clean": [
            (generate_text(rng, 100, "ou"), "ou", "web") for _ in range(150)
        ],
        "odd": [(text, None, "odd") for text in (*EDGE_CASE_TEXTS, "buy it now " * 40)],
    }
    rows = [
        (category, *row)
        for category, category_rows in cases.items()
        for row in category_rows
    ]
    docs = make_df(
        spark, [(n, *row[1:]) for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    results = sorted(assess_quality(with_conflicting_columns(docs)).collect())
    pairs = list(zip(rows, results, strict=True))
    return {
        category: [(row[1], result) for row, result in pairs if row[0] == category]
        for category in cases
    }


def get_filter_decisions(assessed, *categories):
    return {result.kept for category in categories for _, result in assessed[category]}


def test_statistics_match_reference_for_all_texts(assessed):
    for text, result in (pair for pairs in assessed.values() for pair in pairs):
        assert result[1:7] == base_statistics(text)
    assert get_filter_decisions(assessed, "odd") == {False}


def test_keeps_clean_texts_of_any_length_and_drops_low_quality(assessed):
    assert get_filter_decisions(assessed, "clean", "more clean", "long") == {True}
    assert get_filter_decisions(assessed, "menus", "shouting") == {False}


def test_drops_repetitive_texts_only_when_statistically_significant(spark):
    rng = random.Random(4)

    def make_lines(count, num_words=30):
        return [
            " ".join(split_words(generate_text(rng, num_words))) for _ in range(count)
        ]

    # The padding and the repeated passages are synthetic.
    padded = [
        make_lines(19 - copies) + ["kato nari"] * (copies + 1)
        for copies in (8, 10, 12, 14)
    ]
    repetitive = [[" ".join(make_lines(1, 360) + make_lines(1, 120) * 2)]]
    clean = [make_lines(rng.randint(2, 20)) for _ in range(100)] + [
        make_lines(2) + ["kato nari"] * 2
    ]
    docs = make_documents_df(spark, map("\n".join, padded + repetitive + clean))
    rows = sorted(assess_quality(docs).collect())
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [False] * 5 + [True] * len(clean)


def test_mass_duplicates_do_not_shift_baseline(assessed):
    assert get_filter_decisions(assessed, "flood") == {False}


def test_baseline_is_fitted_per_language_and_source(assessed):
    assert get_filter_decisions(assessed, "tables") == {True}


def test_small_and_null_groups_fall_back_to_broader_baseline(assessed):
    assert get_filter_decisions(assessed, "clean without peers") == {True}
    assert get_filter_decisions(assessed, "menu without peers") == {False}


def test_filter_preserves_duplicates_null_ids_and_schema(spark, without_broadcasts):
    clean_text = generate_text(random.Random(2), 80)
    expected = [
        (1, clean_text, None, None),
        (1, clean_text, None, None),
        (None, clean_text, "ka", "web"),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark, [*expected, (1, "short", None, None), (None,) * 4], DOCUMENT_SCHEMA
        )
    )
    result = drop_low_quality(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text", "lang", "source"), expected)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []


def test_statistics_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(
        compute_text_statistics(queries.read_table(spark, small_dir, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


def test_filter_decisions_match_sample_corpus_labels(spark, medium_dir):
    assessed = queries.quality_outliers(spark, medium_dir).where("NOT base_failed")
    rows = assessed.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert rows.kept[rows.quality == 1].mean() > 0.99
    assert rows.kept[rows.quality == 0].mean() < 0.05


class TestMinimumCovarianceDeterminant:
    SCATTER = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, -0.3], [0.0, -0.3, 2.0]])

    @pytest.fixture
    def points(self, spark):
        rng = np.random.default_rng(0)
        inliers = rng.multivariate_normal([1, 2, 3], self.SCATTER, 4_000)
        # Multivariate outliers: each coordinate on its own is within the normal range.
        outliers = rng.normal([3, 0, 3], 0.2, (600, 3))
        rows = [(1, point) for point in np.vstack([inliers, outliers]).tolist()]
        rows += [(2, [5.0, 5.0, 5.0])] * 10 + [(3, [0.0, 0.0, 0.0])]
        return make_df(spark, rows, "cohort long, point array<double>")

    def test_estimate_is_robust_to_outliers(self, points):
        fitted, constant = sorted(
            robust.fit_mcd(points, [0.01] * 3, min_points=5).collect()
        )
        assert fitted.centre == pytest.approx([1, 2, 3], abs=0.1)
        scatter = np.linalg.inv(np.reshape(fitted.precision, (3, 3)))
        assert scatter == pytest.approx(self.SCATTER, abs=0.2)
        assert np.reshape(constant.precision, (3, 3)) == pytest.approx(
            np.eye(3) / 0.01**2
        )

    def test_non_convergence_is_logged(self, points, monkeypatch, caplog):
        monkeypatch.setattr(robust, "MAX_STEPS", 1)
        robust.fit_mcd(points, [0.01] * 3)
        assert "not converged" in caplog.text

    def test_chi_square_quantiles_match_reference_values(self):
        assert robust.chi_square_quantile(0.975, 1) == pytest.approx(5.024, abs=1e-3)
        assert robust.chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
