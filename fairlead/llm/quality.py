"""Filter documents by their likelihood ratio between a trusted corpus and the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). Instead of resampling, each
document's mean log-likelihood ratio is compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from fairlead.llm.tokens import (
    WHITE_SPACE,
    WORDS_WITH_SPLIT_PUNCTUATION,
    ngrams,
    iter_text_batches,
    tokenize,
    hash_windows,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each code point has exactly one byte that is not a UTF-8 continuation byte.
_UNCOUNTED_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, num_buckets: int = 2**16, prior: float = 8.0
) -> np.ndarray:
    """Compute the log ratio of trusted to raw probability for each hash bucket.

    Counts all n-grams in both ``text`` columns, including those in duplicate rows. If either corpus
    has no tokens, there is no evidence to score texts with and all log ratios are 0.

    Args:
        prior: Additive smoothing for each bucket's trusted count and rescaled raw count, so that a
            text isn't penalized for n-grams that are merely unseen in a small trusted corpus.
    """
    raw_counts = _count_ngrams_by_bucket(raw, num_buckets)
    trusted_counts = _count_ngrams_by_bucket(trusted, num_buckets)
    if not raw_counts.any():
        return np.zeros(num_buckets)
    return np.log(
        (trusted_counts + prior)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + prior)
    )


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and filter flags in one pass over ``text``, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by an 8-gram that occurs at least twice in the text
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams
    - ``base_failed``: the text has too few words or too many repeated words
    - ``kept``: the base checks passed and ``log_ratio`` is at or above the threshold

    A null or empty text scores 0 on every metric and fails. Texts are not truncated, and duplicate
    rows are evaluated independently. Empty input returns no rows. Input columns with the above
    names are overwritten.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)
    field_names = [*METRIC_COLUMNS, "log_ratio"]

    @arrow_udf(
        ", ".join(f"{name} long" for name in METRIC_COLUMNS) + ", log_ratio double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        batch_metrics = [
            (*_compute_metrics(batch), _compute_mean_log_ratios(batch, model.value))
            for batch in iter_text_batches(texts)
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate(chunks) for chunks in zip(*batch_metrics)], field_names
        )

    # Mark the UDF nondeterministic, or a downstream filter on the flags would evaluate it twice.
    scored = docs.withColumn("kept", score_texts.asNondeterministic()("text"))
    num_words = col("n_words")
    num_repeat_words = col("n_repeat_words")
    return (
        scored.withColumns({name: col("kept")[name] for name in field_names})
        .withColumn(
            "base_failed",
            (num_words < min_words)
            | (100 * num_repeat_words > max_repeat_percent * num_words),
        )
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= threshold))
    )


def _count_ngrams_by_bucket(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per bucket, pre-aggregating to shuffle at most one row per task and bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in iter_text_batches(batch["text"]):
                counts += np.bincount(
                    _extract_features(texts, num_buckets)[0], minlength=num_buckets
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), num_buckets)


def _extract_features(
    texts: list[bytes], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and row index of each unigram and bigram. Punctuation runs are tokens."""
    unigrams = tokenize(texts, WORDS_WITH_SPLIT_PUNCTUATION)
    hashes, row_ids = map(np.concatenate, zip(unigrams, ngrams(unigrams, (0, 1))))
    return (hashes % num_buckets).astype(np.int64), row_ids


def _compute_mean_log_ratios(texts: list[bytes], log_ratios: np.ndarray) -> np.ndarray:
    buckets, row_ids = _extract_features(texts, len(log_ratios))
    feature_counts = np.bincount(row_ids, minlength=len(texts))
    return np.bincount(row_ids, log_ratios[buckets], len(texts)) / np.maximum(
        feature_counts, 1
    )


def _compute_metrics(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Compute one array for each metric in ``METRIC_COLUMNS``."""
    words = tokenize(texts)
    hashes, within_text = hash_windows(words, range(REPEAT_WINDOW))
    starts = np.flatnonzero(within_text)
    window_keys = hashes[starts] + words.rows[starts].astype(np.uint64)
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return (
        np.bincount(words.rows, minlength=len(texts)),
        np.fromiter(
            (len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts), np.int64
        ),
        np.fromiter(
            (len(text) - len(text.translate(None, SYMBOLS)) for text in texts), np.int64
        ),
        np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        np.bincount(words.rows[is_repeated], minlength=len(texts)),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))
