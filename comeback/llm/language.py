"""Language identification with an interpolated Kneser-Ney character model per language.

Spark counts the character 4-grams of all labelled texts and computes the Kneser-Ney estimates. Each
language model is stored as a few sorted hash arrays. A text is assigned the language with the lowest
cross-entropy (bits per character), and is rejected if that exceeds a threshold calibrated on the
language's held-out texts. Text is normalized to lowercase letters and Unicode marks; any run of
other characters becomes a single word boundary.
"""

import logging
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    count,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    lit,
    log2,
    percentile,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from comeback.llm import arrays
from comeback.llm.frames import join_with_auto_broadcast, uniform, sanitize_text
from comeback.workspace import checkpoint

logger = logging.getLogger(__name__)

UNDETERMINED = "und"

# Four 16-bit symbols are packed into one integer, with the last in the low bits. No symbol is 0, so
# n-grams of different orders never collide.
NGRAM_ORDER = 4
_SYMBOL_BITS = 16
_BOUNDARY_SYMBOL = 0x20

# Fraction of labelled texts held out to calibrate the rejection thresholds.
CALIBRATION_FRACTION = 0.125
# The median cross-entropy of n held-out texts has an uncertainty of about this many bits / sqrt(n).
_UNCERTAINTY_BITS = 2.0
# Sampling noise shifts the cross-entropy of n characters by up to about this many bits / sqrt(n).
_NOISE_BITS = 6.0
_COUNTS_PER_FLUSH = 1 << 20
_RARITY_STEPS_PER_BIT = 32

# Sorted hashes and their values.
HashArrays = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModels:
    """Discounted n-gram probability masses and context backoff weights for each language."""

    tables: dict[str, tuple[HashArrays, HashArrays]]
    # Rejection thresholds in bits per character. A language without a threshold rejects nothing.
    limits: dict[str, float] = field(default_factory=dict)


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _BOUNDARY_SYMBOL
    code_point = ord(character.lower()[0])
    # Map the rare code points above 16 bits into the surrogate range, which valid text never uses.
    return code_point if code_point <= 0xFFFF else 0xD800 + code_point % 0x800


def _suffix_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


def _extract_ngrams(window: arrays.ByteWindow) -> arrays.Ragged:
    """Return the n-gram ending at each symbol, left-padding each text with boundary symbols."""
    code_points, offsets = arrays.decode_code_points(window)
    code_points = code_points.astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, np.uint16)
    symbol_lookup[unique_code_points] = [
        _encode_symbol(chr(cp)) for cp in unique_code_points
    ]
    symbols = symbol_lookup[code_points]
    is_word_char = symbols != _BOUNDARY_SYMBOL
    symbols, offsets = arrays.Ragged(symbols, offsets).where(
        is_word_char | np.roll(is_word_char, 1)
    )

    padded = np.concatenate(
        [np.full(NGRAM_ORDER - 1, _BOUNDARY_SYMBOL, np.uint16), symbols]
    ).astype(">u2")
    ngrams = np.ndarray(len(symbols), ">u8", padded, strides=(2,)).astype(np.uint64)
    boundary_ngram = np.full(NGRAM_ORDER, _BOUNDARY_SYMBOL, np.uint16).view(np.uint64)
    for prefix_len in range(1, NGRAM_ORDER):
        indices = (offsets[:-1] + prefix_len - 1)[np.diff(offsets) >= prefix_len]
        mask = np.uint64(_suffix_mask(prefix_len))
        ngrams[indices] = ngrams[indices] & mask | boundary_ngram & ~mask
    return arrays.Ragged(ngrams, offsets)


def _iter_partial_counts(texts: pa.Array) -> Iterator[pa.Table]:
    """Yield partial n-gram counts for `texts` in tables of bounded size."""
    pending = []
    for window in arrays.iter_byte_windows(texts):
        if sum(map(len, pending)) > _COUNTS_PER_FLUSH:
            yield pa.concat_tables(pending)
            pending = []
        ngrams, counts = np.unique(_extract_ngrams(window).values, return_counts=True)
        pending.append(pa.table({"gram": ngrams.view(np.int64), "n": counts}))
    yield pa.concat_tables(pending)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            batch.select(["lang", "held_out"]).to_pandas().groupby(["lang", "held_out"])
        )
        for (lang, held_out), row_indices in groups.indices.items():
            for partial_counts in _iter_partial_counts(batch["text"].take(row_indices)):
                sums = partial_counts.group_by("gram", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                group_keys = {"lang": lang, "held_out": bool(held_out)}
                group_keys = {
                    name: pa.repeat(value, len(sums))
                    for name, value in group_keys.items()
                }
                yield from pa.table(
                    group_keys | {"gram": sums["gram"], "n": sums["n_sum"]}
                ).to_batches()


def _build_hash_arrays(keys: np.ndarray, values: np.ndarray) -> HashArrays:
    hashes = arrays.mix64(keys)
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def _suffixes(orders: range) -> Column:
    ngram = F.col("gram")
    return array(
        *(
            ngram if n == NGRAM_ORDER else ngram.bitwiseAND(_suffix_mask(n))
            for n in orders
        )
    )


def _compute_discounted_masses(counts: DataFrame, discount: float) -> DataFrame:
    """Compute the frequency `n` and discounted `mass` at every order from highest-order counts."""
    keys = ("trial", "lang", "gram")
    suffix_pairs = arrays_zip(
        _suffixes(range(1, NGRAM_ORDER + 1)), _suffixes(range(NGRAM_ORDER))
    )
    ngrams = (
        counts.select(
            "trial", "lang", "n", inline(suffix_pairs).alias("gram", "shorter")
        )
        .groupBy(*keys, "shorter")
        .agg(F.sum("n").alias("n"))
    )
    # The highest order uses raw counts; lower orders use continuation counts (distinct predecessors).
    is_highest_order = (
        f"shiftrightunsigned(gram, {_SYMBOL_BITS * (NGRAM_ORDER - 1)}) > 0"
    )
    counts_expr = f"stack(2, gram, n, if({is_highest_order}, n, 0), shorter, 0L, 1L) AS (gram, n, count)"
    # Window partitions are bounded because a context has at most one row per symbol.
    context_window = Window.partitionBy(
        "trial", "lang", shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    return (
        ngrams.selectExpr("trial", "lang", counts_expr)
        .where("gram <> 0")
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.sum("count").alias("count"))
        .withColumn(
            "mass", (F.col("count") - discount) / F.sum("count").over(context_window)
        )
    )


def _select_top_ngrams(masses: DataFrame, max_ngrams: int) -> pd.DataFrame:
    """Collect up to `max_ngrams` n-grams per model set, ranked by frequency within each language."""
    totals = checkpoint(masses.groupBy("trial", "lang").agg(F.sum("n").alias("total")))
    rarity = floor(log2(F.col("total") / F.col("n")) * _RARITY_STEPS_PER_BIT)
    scored = join_with_auto_broadcast(masses, totals, ["trial", "lang"]).withColumn(
        "rarity", rarity
    )
    # Find the cutoff with a histogram, since a sort would send all n-grams through a single task.
    histogram = sorted(scored.groupBy("trial", "rarity").count().collect())
    is_pruned = lit(False)
    for is_calibration, bins in groupby(histogram, lambda row: row.trial):
        _, rarities, bin_counts = zip(*bins, strict=True)
        if (cutoff := bisect_right(list(accumulate(bin_counts)), max_ngrams)) < len(
            bin_counts
        ):
            is_pruned |= (F.col("trial") == is_calibration) & (
                F.col("rarity") >= rarities[cutoff]
            )
            logger.warning(
                "The %s models keep %d of %d n-grams; raise max_ngrams for unpruned scores",
                "calibration" if is_calibration else "language",
                sum(bin_counts[:cutoff]),
                sum(bin_counts),
            )
    return (
        scored.where(~is_pruned)
        .select("trial", "lang", "gram", "mass")
        .toArrow()
        .to_pandas()
    )


def _build_language_tables(
    masses: pd.DataFrame,
) -> dict[str, tuple[HashArrays, HashArrays]]:
    tables = {}
    for lang, rows in masses.groupby("lang"):
        ngrams = rows["gram"].to_numpy().view(np.uint64)
        mass = rows["mass"].to_numpy()
        contexts, context_indices = np.unique(
            ngrams >> np.uint64(_SYMBOL_BITS), return_inverse=True
        )
        # Discounted and pruned mass goes to the lower-order model so that probabilities sum to 1.
        backoff_weights = 1 - np.bincount(context_indices, mass)
        tables[lang] = (
            _build_hash_arrays(ngrams, mass),
            _build_hash_arrays(contexts, backoff_weights),
        )
    return tables


def _lookup_hashes(table: HashArrays, hashes: np.ndarray, default: float) -> np.ndarray:
    sorted_hashes, values = table
    indices = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[indices] == hashes, values[indices], default)


def _iter_probabilities(
    tables: dict, ngrams: np.ndarray, order: int = NGRAM_ORDER
) -> Iterator[np.ndarray]:
    """Yield P(last symbol | context) for each n-gram, one language at a time."""
    if order == 0:
        yield from (np.full(len(ngrams), 2.0**-_SYMBOL_BITS) for _ in tables)
        return
    suffix_indices, suffixes = pd.factorize(ngrams & np.uint64(_suffix_mask(order - 1)))
    context_indices, contexts = pd.factorize(ngrams >> np.uint64(_SYMBOL_BITS))
    hashes = arrays.mix64(ngrams)
    contexts = arrays.mix64(contexts)
    lower_order_probs = _iter_probabilities(tables, suffixes, order - 1)
    for (masses, weights), backoff_probs in zip(
        tables.values(), lower_order_probs, strict=True
    ):
        yield _lookup_hashes(masses, hashes, 0) + _lookup_hashes(weights, contexts, 1)[
            context_indices
        ] * backoff_probs[suffix_indices]


def compute_cross_entropies(
    tables: dict, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy per language, in bits per symbol, and its symbol count."""
    bits = np.zeros((len(texts), len(tables)))
    symbol_counts = np.zeros(len(texts), np.int64)
    for window in arrays.iter_byte_windows(texts):
        ngrams = _extract_ngrams(window)
        codes, unique_ngrams = pd.factorize(ngrams.values)
        symbol_counts[window.rows] += ngrams.lengths()
        for lang_index, probabilities in enumerate(
            _iter_probabilities(tables, unique_ngrams)
        ):
            neg_log_probs = arrays.Ragged(
                -np.log2(probabilities)[codes], ngrams.offsets
            )
            bits[window.rows, lang_index] += neg_log_probs.sums(np.float64)
    return bits / np.maximum(symbol_counts, 1)[:, None], symbol_counts


def _predict_language(spark: SparkSession, models: LanguageModels) -> Column:
    """Predict the language of `text` as a struct, or null if there are no letters or no models."""
    schema = (
        "lang string, score double, entropy double, excess double, accepted boolean"
    )
    if not models.tables:
        return from_json(lit(None).cast("string"), schema)
    broadcast_tables = spark.sparkContext.broadcast(models.tables)
    languages = list(models.tables)
    thresholds = np.array([models.limits.get(lang, np.inf) for lang in languages])

    @arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        entropies, symbol_counts = compute_cross_entropies(
            broadcast_tables.value, texts
        )
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        # Characters are highly correlated, so the effective sample size grows only as sqrt(n).
        effective_counts = np.sqrt(np.maximum(symbol_counts, 1))
        adjusted_entropies = min_entropies - _NOISE_BITS / effective_counts
        columns = {
            "lang": pa.array(languages).take(best_indices),
            "score": 1
            / np.exp2(
                (min_entropies[:, None] - entropies) * effective_counts[:, None]
            ).sum(axis=1),
            "entropy": min_entropies,
            "excess": adjusted_entropies,
            "accepted": adjusted_entropies <= thresholds[best_indices],
        }
        return pa.StructArray.from_arrays(
            columns.values(), columns, mask=pa.array(symbol_counts == 0)
        )

    return predict(when(sanitize_text().rlike(r"\p{L}"), sanitize_text()).otherwise(""))


def _calibrate_rejection_thresholds(
    held_out: DataFrame, models: LanguageModels, false_reject_rate: float
) -> dict:
    """Compute per-language rejection thresholds by scoring distinct `held_out` texts with `models`."""
    prediction = _predict_language(held_out.sparkSession, models).alias("guess")
    is_correct = F.col("guess.lang") == F.col("lang")
    # Round to limit the number of distinct values an exact percentile has to track.
    entropy_aggs = (
        F.max(when(is_correct, F.round(F.col("guess")[name], 2))).alias(name)
        for name in ("entropy", "excess")
    )
    # Small samples miss the tail, and short texts understate the noise-adjusted entropy of long
    # ones. Keep the threshold above the median by a margin based on the spread and sample size.
    normal, median = NormalDist(), F.median("entropy")
    sigma = percentile("entropy", normal.cdf(1)) - median
    z_score = -normal.inv_cdf(false_reject_rate) if 0 < false_reject_rate < 1 else 0
    margin = z_score * sigma + try_divide(
        lit(_UNCERTAINTY_BITS), sqrt(count("entropy"))
    )
    threshold = greatest(percentile("excess", 1 - false_reject_rate), median + margin)
    thresholds = (
        held_out.select("lang", xxhash64("text").alias("digest"), prediction)
        .groupBy("lang", "digest")
        .agg(*entropy_aggs)
        .groupBy("lang")
        .agg(threshold.alias("limit"))
        .dropna()
    )
    return dict(thresholds.collect())


def fit_languages(
    labelled_docs: DataFrame,
    discount: float = 0.75,
    max_ngrams: int = 1_000_000,
    false_reject_rate: float = 0.001,
) -> LanguageModels:
    """Fit a model for each non-null `lang` on the full `text` of all its documents.

    The models keep at most `max_ngrams` n-grams in total, at up to 24 bytes each, and a warning is
    logged if rarer ones are pruned. Calibration models are fitted at the same time, excluding a
    held-out set. Each language's threshold is set so that they would reject at most
    `false_reject_rate` of its held-out texts. Duplicate held-out texts are counted once.
    """
    # Split by text hash so that duplicates cannot leak between the training and held-out sets.
    texts = labelled_docs.select(F.col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    texts = texts.withColumn("held_out", uniform("text") < CALIBRATION_FRACTION)
    counts = (
        texts.mapInArrow(
            _count_ngrams, "lang string, held_out boolean, gram long, n long"
        )
        .groupBy("lang", "gram")
        .agg(
            expr("sum(n) AS in_all"),
            expr("sum(n) FILTER (WHERE NOT held_out) AS in_trial"),
        )
        .selectExpr(
            "lang", "gram", "stack(2, false, in_all, true, in_trial) AS (trial, n)"
        )
        .dropna()
    )
    masses = _select_top_ngrams(
        checkpoint(_compute_discounted_masses(counts, discount)), max_ngrams
    )
    calibration_models = LanguageModels(_build_language_tables(masses[masses["trial"]]))
    thresholds = _calibrate_rejection_thresholds(
        texts.where("held_out"), calibration_models, false_reject_rate
    )
    return LanguageModels(_build_language_tables(masses[~masses["trial"]]), thresholds)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `cross_entropy` and `accepted` for each row of `docs`.

    Predictions use only the text, without truncation. `score` is the confidence, from 0 to 1,
    relative to the other known languages, and `accepted` indicates whether the text is within the
    language's rejection threshold. Ties are broken by language name. If the text is null or has no
    letters, or no languages were fitted, the result is `und` with score 0 and is not accepted. Other
    columns are ignored, duplicate rows get identical results, and empty input yields an empty result.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, models).alias("guess")
    ).select(
        "doc_id",
        coalesce("guess.lang", lit(UNDETERMINED)).alias("lang_pred"),
        coalesce("guess.score", lit(0.0)).alias("score"),
        F.col("guess.entropy").alias("cross_entropy"),
        coalesce("guess.accepted", lit(False)).alias("accepted"),
    )


def drop_unknown_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Keep the rows that `identify_languages` accepts, filling a null `lang` with the prediction.

    All other values pass through unchanged, and no shuffle is required.
    """
    prediction = _predict_language(docs.sparkSession, models)
    scored_docs = docs.select(struct("*").alias("row"), prediction.alias("guess"))
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["lang"] = coalesce(columns.get("lang", lit(None)), F.col("guess.lang"))
    # Unlike a filter, a generator is not pushed below the projection, so each text is scored once.
    accepted = explode(when(F.col("guess.accepted"), array("guess"))).alias("guess")
    return scored_docs.select("row", accepted).select(
        *(col.alias(name) for name, col in columns.items())
    )
