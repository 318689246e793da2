"""Score toxicity with sparse logistic regression over hashed n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013):
each weight has its own learning rate, and L1 regularization keeps most weights at exactly 0.
Examples are partitioned into shards that train in parallel, and the shard weights are averaged.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from fairlead.llm.tokens import (
    WORDS_WITHOUT_PUNCTUATION,
    Tokens,
    ngrams,
    iter_text_batches,
    tokenize,
)
from fairlead.session import shuffle_partitions
from fairlead.storage.folders import checkpoint

# Feature values for unigrams, bigrams, and skip-grams with a gap of one or two words.
# Each shape has its own hash range, so the many rare word pairs can't collide with unigrams.
NGRAM_SHAPE_WEIGHTS = {(0,): 1.0, (0, 1): 0.5, (0, 2): 0.5, (0, 3): 0.5}
HASH_BITS_PER_SHAPE = 20
BIAS_INDEX = len(NGRAM_SHAPE_WEIGHTS) << HASH_BITS_PER_SHAPE

# Feature vectors of longer texts are scaled down to the norm of a text with this many words.
UNSCALED_WORDS = 100

# Length normalization would dilute a single toxic passage, so longer texts are also scored in
# sliding windows of this many words. Windows overlap by 50%, so any passage up to half this
# length is fully contained in one of them.
WINDOW_WORDS = 200

# Punctuation and whitespace from the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters and training data limits.

    Attributes:
        alpha, beta: Each weight's learning rate is ``alpha / (beta + sqrt(sum(gradient ** 2)))``.
        max_examples: Maximum number of labelled documents, sampled by the hash of their id.
        shard_bytes: Approximate bytes of text per training task.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 4
    max_examples: int = 50_000
    shard_bytes: int = 24 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights and their feature indices. Feature ``BIAS_INDEX`` is the intercept."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from ``docs.text``, joined on ``doc_id``.

    Null ids and null labels are ignored, ids with conflicting labels count as toxic, and examples
    are deduplicated by text and label. With no examples, the model is empty and always scores 0.5.
    """
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_examples)
    )
    examples = checkpoint(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0]
    num_shards = math.ceil((total_bytes or 1) / config.shard_bytes)

    def fit_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("text", "ascending"), ("toxic", "ascending")])
        weights = _fit_ftrl(sorted_shard, config)
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    mean_weights = (
        examples.withColumn("shard", pmod(xxhash64("text"), lit(num_shards)))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        # Sum as decimals so the result doesn't depend on aggregation order.
        .agg(
            (
                F.sum(col("weight").cast("decimal(18, 9)")).cast("double") / num_shards
            ).alias("mean")
        )
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(
        mean_weights["feature"].to_numpy(), mean_weights["mean"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

    The score is the maximum over the full ``text`` and its overlapping windows of ``WINDOW_WORDS``
    words. It depends only on the text; null or empty text is scored from the bias alone. Duplicate
    rows are each scored, empty input produces empty output, and existing ``score`` and
    ``predicted`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.bincount(*broadcast_model.value, BIAS_INDEX + 1)
        margins = [
            _compute_max_margins(batch, weights) for batch in iter_text_batches(texts)
        ]
        return pa.array(_sigmoid(np.concatenate(margins)))

    return docs.withColumn("score", score.asNondeterministic()("text")).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _compute_max_margins(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    def compute_margins(tokens: Tokens, num_texts: int) -> np.ndarray:
        features, values, row_offsets = _extract_features(tokens, num_texts)
        return np.add.reduceat(weights[features] * values, row_offsets[:-1])

    tokens = _tokenize_words(texts)
    max_margins = compute_margins(tokens, len(texts))
    windows, text_indices = _build_sliding_windows(tokens)
    np.maximum.at(
        max_margins, text_indices, compute_margins(windows, len(text_indices))
    )
    return max_margins


def _tokenize_words(texts: list[bytes]) -> Tokens:
    normalized = [
        _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace").lower())
        for text in texts
    ]
    return tokenize([text.encode() for text in normalized], WORDS_WITHOUT_PUNCTUATION)


def _build_sliding_windows(tokens: Tokens) -> tuple[Tokens, np.ndarray]:
    """Return the windows of long texts as separate texts, and each window's source text index.

    The last window of a text is shifted back so that it is full length and ends at the last word.
    """
    lengths = np.bincount(tokens.rows)
    stride = WINDOW_WORDS // 2
    window_counts = np.where(
        lengths > WINDOW_WORDS, (lengths - WINDOW_WORDS - 1) // stride + 2, 0
    )
    text_indices = np.repeat(np.arange(len(lengths)), window_counts)
    window_indices = np.arange(len(text_indices))
    offsets = (window_indices - np.searchsorted(text_indices, text_indices)) * stride
    offsets = np.minimum(offsets, lengths[text_indices] - WINDOW_WORDS)
    starts = np.searchsorted(tokens.rows, text_indices) + offsets
    token_indices = np.add.outer(starts, np.arange(WINDOW_WORDS)).ravel()
    return (
        Tokens(tokens.hashes[token_indices], np.repeat(window_indices, WINDOW_WORDS)),
        text_indices,
    )


def _extract_features(
    tokens: Tokens, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features and bias in CSR form: indices, values, row offsets."""
    key_arrays = [np.arange(num_texts) << 32 | BIAS_INDEX]
    for shape_index, shape in enumerate(NGRAM_SHAPE_WEIGHTS):
        hashes, rows = ngrams(tokens, shape)
        buckets = (hashes >> 64 - HASH_BITS_PER_SHAPE).astype(np.int64)
        key_arrays.append(rows << 32 | shape_index << HASH_BITS_PER_SHAPE | buckets)
    packed_keys = np.sort(np.concatenate(key_arrays))
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    rows = packed_keys >> 32
    features = packed_keys.astype(np.int32)
    lengths = np.maximum(np.bincount(tokens.rows, minlength=num_texts), UNSCALED_WORDS)
    values = np.array([*NGRAM_SHAPE_WEIGHTS.values(), 1.0])[
        features >> HASH_BITS_PER_SHAPE
    ]
    values *= np.sqrt(UNSCALED_WORDS / lengths)[rows]
    values[features == BIAS_INDEX] = 1
    return (
        features,
        values.astype(np.float32),
        np.searchsorted(rows, np.arange(num_texts + 1)),
    )


def _fit_ftrl(shard: pa.Table, config: TrainingConfig) -> np.ndarray:
    batches = (
        _extract_features(_tokenize_words(texts), len(texts))
        for texts in iter_text_batches(shard["text"])
    )
    examples = [
        (features[start:end], values[start:end])
        for features, values, row_offsets in batches
        for start, end in pairwise(row_offsets)
    ]
    labels = shard["toxic"].to_numpy()
    linear_terms = np.zeros(BIAS_INDEX + 1, np.float32)
    squared_grad_sums = np.zeros(BIAS_INDEX + 1, np.float32)

    def compute_weights(linear_term: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear_term, -config.l1, config.l1) - linear_term
        return soft_thresholded / ((config.beta + grad_norm) / config.alpha + config.l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for example_index in rng.permutation(len(examples)):
            features, values = examples[example_index]
            linear_term, squared_grad_sum = (
                linear_terms[features],
                squared_grad_sums[features],
            )
            grad_norm = np.sqrt(squared_grad_sum)
            weights = compute_weights(linear_term, grad_norm)
            gradient = (
                np.float32(_sigmoid(weights @ values) - labels[example_index]) * values
            )
            squared_grad_sum += gradient**2
            linear_terms[features] = (
                linear_term
                + gradient
                - (np.sqrt(squared_grad_sum) - grad_norm) / config.alpha * weights
            )
            squared_grad_sums[features] = squared_grad_sum
    return compute_weights(linear_terms, np.sqrt(squared_grad_sums)).astype(np.float64)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
