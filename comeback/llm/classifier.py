"""Text classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and within-word character n-grams are hashed to learned embeddings, which are
mean-pooled over the full text and fed to a softmax. Training uses stochastic gradient descent (SGD)
in NumPy: in each epoch, every Spark task trains on its own shard and the parameters are averaged.
Features take five times the space of the raw text, so they are recomputed rather than persisted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from comeback.llm import arrays
from comeback.llm.frames import (
    join_with_auto_broadcast,
    select_id_and_text,
    treat_repeats,
)
from comeback.operators.keyed import deduplicate_by_key
from comeback.workspace import checkpoint

_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TRAINING_BATCH_BYTES = 8 << 20

# Embeddings, output weights and output biases.
Parameters = tuple[np.ndarray, np.ndarray, np.ndarray]
# A text's distinct hash buckets and their relative frequencies.
FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    classes: int = 2
    bucket_bits: int = 18
    dimensions: int = 8
    # Maximum number of labelled documents to train on. Larger inputs are sampled by `doc_id` hash.
    max_examples: int = 20_000
    examples_per_shard: int = 4_000
    epochs: int = 3
    # Shards with fewer examples than this get multiple passes per epoch.
    min_steps_per_epoch: int = 3_000
    learning_rate: float = 0.02
    # Mean pooling scales down each embedding's gradient, so embeddings use a higher learning rate.
    embedding_rate: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model. Its size depends only on `TrainingConfig`."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def _hash_features(
    window: arrays.ByteWindow, bucket_bits: int
) -> Iterator[arrays.Ragged]:
    """Yield the hash buckets of each text's features, one feature type at a time."""
    words = arrays.hash_words(window)
    for hashes, offsets in (words, arrays.hash_shingles(words, 2)):
        yield arrays.Ragged(
            (hashes >> np.uint64(64 - bucket_bits)).view(np.int64), offsets
        )

    # Mean pooling cannot detect repetition, so repeated word trigrams map to one shared feature.
    trigrams = arrays.hash_shingles(words, 3)
    row_ids = np.repeat(
        np.arange(len(trigrams.offsets) - 1, dtype=np.uint64), trigrams.lengths()
    )
    duplicates = trigrams.where(pd.Index(trigrams.values + row_ids).duplicated())
    yield arrays.Ragged(np.zeros(len(duplicates.values), np.int64), duplicates.offsets)

    code_points, offsets = arrays.decode_code_points(window)
    code_points = np.maximum(code_points, 0x20)
    is_word_char = code_points != 0x20
    hashes = code_points * _HASH_MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    for size in range(2, _LONGEST_NGRAM + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        within_word = within_word[:-1] & (size == 2 or is_word_char[size - 2 : -1])
        if size >= _SHORTEST_NGRAM:
            yield arrays.Ragged(hashes >> (32 - bucket_bits), offsets).where(
                within_word
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _iter_feature_bags(texts: pa.Array, bucket_bits: int) -> Iterator[FeatureBag]:
    counts_by_text = [[] for _ in range(len(texts))]
    for window in arrays.iter_byte_windows(texts):
        features_by_text = zip(
            *(group.lists() for group in _hash_features(window, bucket_bits)),
            strict=True,
        )
        for partial_counts, features in zip(
            counts_by_text[window.rows], features_by_text, strict=True
        ):
            partial_counts.append(
                np.unique(np.concatenate(features, dtype=np.int32), return_counts=True)
            )
    for partial_counts in counts_by_text:
        buckets, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        if len(partial_counts) > 1:
            totals = np.bincount(buckets, counts)
            buckets = np.flatnonzero(totals)
            counts = totals[totals > 0]
        partial_counts.clear()
        yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _run_sgd(
    params: Parameters,
    batch: pa.RecordBatch,
    lr_scales: np.ndarray,
    config: TrainingConfig,
    seed: int,
) -> None:
    """Update `params` in place with one SGD step per entry of `lr_scales`, on shuffled examples."""
    embeddings, weights, biases = params
    bags = list(_iter_feature_bags(batch["text"], config.bucket_bits))
    labels = batch["label"].to_numpy()
    order = np.random.default_rng(seed).permutation(len(lr_scales)) % len(batch)
    for row, lr_scale in zip(order, lr_scales.tolist(), strict=True):
        buckets, frequencies = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ weights + biases)
        error[labels[row]] -= 1
        vectors -= np.outer(
            frequencies, lr_scale * config.embedding_rate * (weights @ error)
        )
        embeddings[buckets] = vectors
        weights -= np.outer(mean, lr_scale * config.learning_rate * error)
        biases -= lr_scale * config.learning_rate * error


def _train_epoch(
    shards: DataFrame,
    shard_size: float,
    initial_params: Parameters,
    epoch: int,
    config: TrainingConfig,
) -> Parameters:
    """Train each shard from `initial_params` and average the results, weighted by example count."""
    broadcast_params = shards.sparkSession.sparkContext.broadcast(initial_params)
    num_passes = ceil(config.min_steps_per_epoch / shard_size)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = tuple(param.copy() for param in broadcast_params.value)
        num_seen = 0
        for batch in arrays.split_batches_by_bytes(
            batches, "text", _TRAINING_BATCH_BYTES
        ):
            # Decay the learning rate multiplier linearly from 1 to 0 across all epochs.
            progress = (
                np.linspace(num_seen, num_seen + len(batch), num_passes * len(batch))
                / shard_size
            )
            lr_scales = 1 - (epoch + np.minimum(progress, 1)) / config.epochs
            _run_sgd(params, batch, lr_scales, config, config.seed + epoch)
            num_seen += len(batch)
        yield pa.record_batch(
            {"seen": [num_seen], "parts": [[param.tobytes() for param in params]]}
        )

    results = (
        shards.mapInArrow(train_shard, "seen long, parts array<binary>")
        .toArrow()
        .to_pydict()
    )
    broadcast_params.destroy()
    return tuple(
        np.average(
            [np.frombuffer(buffer, np.float32) for buffer in buffers],
            0,
            results["seen"],
        )
        .astype(np.float32)
        .reshape(param.shape)
        for param, buffers in zip(
            initial_params, zip(*results["parts"], strict=True), strict=True
        )
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train on at most `max_examples` full texts to predict the zero-based class `labels.label`.

    Null and out-of-range labels are ignored. If a document has several labels, the lowest is used.
    Rows are deduplicated by `doc_id`, keeping the lexicographically smallest text. With no training
    examples, the model predicts a uniform distribution.
    """
    texts = select_id_and_text(docs)
    sampled_labels = checkpoint(
        labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        .where(col("label").between(0, config.classes - 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(config.seed)))
        .limit(config.max_examples)
    )
    weights = np.random.default_rng(config.seed).normal(
        size=(config.dimensions, config.classes)
    )
    params = (
        np.zeros((1 << config.bucket_bits, config.dimensions), np.float32),
        (weights / np.linalg.norm(weights, axis=0)).astype(np.float32),
        np.zeros(config.classes, np.float32),
    )
    if num_examples := sampled_labels.count():
        num_shards = ceil(num_examples / config.examples_per_shard)
        shards = checkpoint(
            join_with_auto_broadcast(texts, sampled_labels, ["doc_id"])
            .transform(
                treat_repeats,
                lambda df: deduplicate_by_key(df, ["doc_id"], ["text"], F.min),
            )
            .repartitionById(num_shards, F.hash("doc_id"))
            .sortWithinPartitions(xxhash64("doc_id"), "text")
        )
        for epoch in range(config.epochs):
            params = _train_epoch(
                shards, num_examples / num_shards, params, epoch, config
            )
    return SubwordClassifier(*params)


def classify(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return `doc_id` and class `probabilities` for each row of `docs`, scored on the full text.

    Null or empty text has no features, so its probabilities depend only on the biases. Identical
    texts get identical results, other columns are ignored, and empty input yields an empty result.
    """
    # The model is linear before the softmax, so the logits of each bucket can be precomputed.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        model.weights.T @ model.embeddings.T
    )
    biases = model.biases
    bucket_bits = len(model.embeddings).bit_length() - 1

    @arrow_udf("array<double>")
    def predict_proba(texts: pa.Array) -> pa.Array:
        sums = np.zeros((len(texts), len(biases)))
        counts = np.zeros(len(texts))
        for window in arrays.iter_byte_windows(texts):
            for buckets, offsets in _hash_features(window, bucket_bits):
                counts[window.rows] += np.diff(offsets)
                buckets = buckets.astype(np.intp, copy=False)
                for label, logits in enumerate(broadcast_logits.value):
                    sums[window.rows, label] += arrays.Ragged(
                        logits[buckets], offsets
                    ).sums(float)
        return pa.array(
            _softmax(sums / np.maximum(counts, 1)[:, None] + biases).tolist()
        )

    return select_id_and_text(docs).select(
        "doc_id", predict_proba("text").alias("probabilities")
    )
