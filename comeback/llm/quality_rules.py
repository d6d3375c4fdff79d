"""Filter out documents whose text statistics are outliers within their cohort.

Fixed thresholds on individual statistics do not generalize across languages and sources. This
module fits a robust mean and covariance per language and source, and rejects documents whose
Mahalanobis distance is too large. It uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    length,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from comeback.llm.frames import (
    WORD_PATTERN,
    join_with_auto_broadcast,
    materialize_parquet,
    sanitize_text,
    anti_join,
    split_words,
)
from comeback.llm.robust import (
    adjust_for_noise,
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from comeback.workspace import checkpoint

SYMBOLS = r"[#*$%&|<>]"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_capitals",
)

# Feature vector for outlier detection. The arcsine square root transform stabilizes the variance
# of proportions. Length is excluded because long texts are not lower quality. Each feature maps to
# a standard deviation floor, for cohorts where most texts have the same value, and the sampling
# noise of a single text, which decreases with its length. The noise terms reflect that non-letters
# occur in whole words (such as numbers) and repeated words occur in whole phrases.
FEATURES = {
    "ln(word_chars / n_words)": (0.01, "0.5 / sqrt(n_words)"),
    "asin(sqrt(n_symbols / word_chars))": (0.01, "0.5 / sqrt(word_chars)"),
    "asin(sqrt(n_dup_lines / n_lines))": (0.04, "0.3 / sqrt(n_lines)"),
    "asin(sqrt(n_repeat_words / n_words))": (0.04, "1.5 / sqrt(n_words)"),
    "asin(sqrt(n_non_letters / word_chars))": (0.01, "0.5 / sqrt(n_words)"),
    "asin(sqrt(n_capitals / word_chars))": (0.01, "0.5 / sqrt(word_chars)"),
}

# Sorting makes identical word trigrams adjacent. Trailing trigrams are null-padded and never match.
_SORTED_WINDOWS = """
    sort_array(arrays_zip(
        words, slice(words, 2, size(words)), slice(words, 3, size(words)), sequence(0, size(words))
    ))"""
_REPEATED_WORDS = """
    aggregate(
        sort_array(flatten(transform(
            filter(
                sequence(0, size(windows) - 1),
                i -> windows[i].`2` <=> get(windows, i + 1).`2` AND windows[i].`2` IS NOT NULL
                    AND windows[i].`1` = windows[i + 1].`1`
                    AND windows[i].words = windows[i + 1].words),
            i -> array(windows[i].`3`, windows[i + 1].`3`)))),
        named_struct('covered', 0, 'previous', -3),
        (state, start) -> named_struct(
            'covered', state.covered + least(3, start - state.previous), 'previous', start)
    ).covered"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed base rules and the outlier test."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # MCD support fraction: the proportion of each language and source assumed to be inliers.
    support: float = 0.75
    # Expected rejection rate for documents with normally distributed features.
    false_reject_rate: float = 1e-6
    # Minimum number of distinct texts required to fit an estimate.
    min_peers: int = 50


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with exact `STATISTICS` counts over the full text."""
    text = col("text")
    passthrough_cols = [name for name in docs.columns if name != "text"]
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(
        *passthrough_cols, split_words(text).alias("words"), lines.alias("lines")
    )
    tokenized = tokenized.select(
        *passthrough_cols,
        size("words").alias("n_words"),
        size("lines").alias("n_lines"),
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        array_join("words", "").alias("characters"),
        expr(_SORTED_WINDOWS).alias("windows"),
    )
    # Most characters are lowercase letters. Strip them first so the other regexes scan less text.
    tokenized = tokenized.withColumn("rare", regexp_replace("characters", "[a-z]+", ""))

    def count_chars(char_class: str) -> Column:
        return length("rare") - length(regexp_replace("rare", f"{char_class}+", ""))

    counts = {
        "word_chars": length("characters"),
        "n_symbols": count_chars(SYMBOLS),
        "n_repeat_words": expr(_REPEATED_WORDS),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    stat_cols = (
        counts.get(name, col(name)).cast("long").alias(name) for name in STATISTICS
    )
    return tokenized.select(*passthrough_cols, *stat_cols)


def _decision_keys() -> dict[str, Column]:
    """Return the key columns that determine a document's quality decision."""
    return {
        "lang": col("lang").cast("string"),
        "source": col("source").cast("string"),
        "digest": unhex(md5(sanitize_text())),
    }


def _compute_decisions(docs: DataFrame, rules: QualityRules) -> DataFrame:
    keys = (key.alias(name) for name, key in _decision_keys().items())
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    # Quantize to multiples of 1/1024 so sums of products are exact regardless of row order.
    feature_vector = array(
        *(expr(f"rint(1024 * {feature}) / 1024") for feature in FEATURES)
    )
    std_floors, noise_exprs = zip(*FEATURES.values(), strict=True)
    doc_stats = (
        materialize_parquet(
            compute_text_statistics(docs.select("doc_id", *keys, sanitize_text())),
            "text_statistics",
        )
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn(
            "point", when(~col("base_failed") & (col("n_words") > 0), feature_vector)
        )
    )

    cohort_levels = (
        array("lang", "source"),
        array("lang"),
        array().cast("array<string>"),
    )
    cohorts = posexplode(array(*(xxhash64(to_json(level)) for level in cohort_levels)))
    cohorts = cohorts.alias("level", "cohort")
    samples = (
        doc_stats.where(col("point").isNotNull())
        .select("digest", "point", cohorts)
        .distinct()
    )
    estimates = fit_mcd(
        materialize_parquet(samples.select("cohort", "point"), "quality_points"),
        std_floors,
        rules.support,
        rules.min_peers,
    )
    candidate_cohorts = (
        doc_stats.select("lang", "source").distinct().select("*", cohorts)
    )
    most_specific_estimates = checkpoint(
        join_with_auto_broadcast(candidate_cohorts, estimates, ["cohort"])
        .groupBy("lang", "source")
        .agg(min_by(struct("centre", "precision"), "level").alias("estimate"))
        .select("lang", "source", "estimate.*")
    )

    max_distance = (
        chi_square_quantile(1 - rules.false_reject_rate, len(FEATURES)) ** 0.5
    )
    return (
        join_with_auto_broadcast(
            doc_stats, most_specific_estimates, ["lang", "source"], "left"
        )
        .withColumn(
            "point", adjust_for_noise([expr(noise_expr) for noise_expr in noise_exprs])
        )
        .withColumn("distance", sqrt(squared_mahalanobis_distance(len(FEATURES))))
        .withColumn(
            "kept",
            ~col("base_failed") & (coalesce("distance", lit(0.0)) <= max_distance),
        )
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, `STATISTICS`, `base_failed`, `kept` and `distance` for each row of `docs`.

    Texts that are too short or too repetitive fail the base rules; null and empty texts have zero
    words. The rest are scored against their (`lang`, `source`) cohort, with null treated as a
    regular key value. If the cohort is too small, scoring falls back to the language, then to the
    whole table; if that is also too small, `distance` is null and the document is kept. Texts with
    fewer lines and words get a larger tolerance for sampling noise.

    Duplicate texts count once per estimate and get the same decision, so heavy duplication cannot
    bias the estimate. Texts are never truncated. Other columns are ignored, and empty input
    produces an empty result.
    """
    base_stats = STATISTICS[:5]
    extra_stats = STATISTICS[5:]
    return _compute_decisions(docs, rules).select(
        "doc_id", *base_stats, "base_failed", "kept", "distance", *extra_stats
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows `assess_quality` keeps, including duplicates, with all columns unchanged."""
    keys = _decision_keys()
    # Materialize first: filtering directly would inline the full `kept` expression into the
    # predicate, duplicating each feature expression hundreds of times.
    decisions = materialize_parquet(
        _compute_decisions(docs, rules).select(*keys, "kept"), "quality_verdicts"
    )
    rejected_keys = decisions.where(~col("kept")).select(*keys).distinct()
    return anti_join(docs, checkpoint(rejected_keys), **keys)
