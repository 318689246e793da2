"""Compute 64-bit token and n-gram hashes within a task, one batch of texts at a time."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are about 10x the text size; this batch size keeps them in the CPU cache.
BATCH_BYTES = 2**18

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation.encode()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_classes(punctuation: int) -> bytes:
    """Build a byte class lookup table. A token is a run of one class; class 0 is a delimiter."""
    return bytes(
        0 if byte in WHITE_SPACE else punctuation if byte in PUNCTUATION else 1
        for byte in range(256)
    )


WORDS_WITHOUT_PUNCTUATION = _build_byte_classes(punctuation=0)
WORDS_WITH_ATTACHED_PUNCTUATION = _build_byte_classes(punctuation=1)
WORDS_WITH_SPLIT_PUNCTUATION = _build_byte_classes(punctuation=2)


class Tokens(NamedTuple):
    """A batch's token hashes in text order, with the row index of each token's text."""

    hashes: np.ndarray
    rows: np.ndarray


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in batches of about ``BATCH_BYTES``, treating nulls as empty."""
    batch, size = [], 0
    for text in texts:
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(batch[-1])
    yield batch


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def make_permutation_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a different fixed permutation of 32-bit hashes."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint32)
        | 1
    )


def hash_tuples(arrays: Sequence[np.ndarray], seed: int | np.ndarray = 0) -> np.ndarray:
    """Combine arrays of the same shape element-wise into order-sensitive hashes."""
    combined = np.full(arrays[0].shape, seed, np.uint64)
    for array in arrays:
        combined *= GOLDEN_GAMMA
        combined += array
    return mix64(combined)


def tokenize(
    texts: Sequence[bytes], byte_classes: bytes = WORDS_WITH_ATTACHED_PUNCTUATION
) -> Tokens:
    """Split texts into hashed tokens, delimited by whitespace by default."""
    joined = b" ".join([b"", *texts, b" " * 7])
    class_ids = np.frombuffer(joined.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    token_runs = np.flatnonzero(class_ids[boundaries])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    row_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    row_ids = np.repeat(np.arange(len(texts)), np.diff(row_offsets))
    return Tokens(_hash_spans(joined, starts, ends), row_ids)


def ngrams(tokens: Tokens, offsets: Sequence[int]) -> Tokens:
    """Build each text's n-grams from token offsets: (0, 1) for bigrams, (0, 2) for skip-bigrams."""
    hashes, within_text = hash_windows(tokens, offsets)
    return Tokens(hashes[within_text], tokens.rows[: len(hashes)][within_text])


def hash_windows(
    tokens: Tokens, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each sliding token window, and a mask of the windows within one text."""
    max_offset = offsets[-1]
    num_windows = max(len(tokens.hashes) - max_offset, 0)
    hashes = hash_tuples(
        [tokens.hashes[offset : offset + num_windows] for offset in offsets], max_offset
    )
    return hashes, tokens.rows[:num_windows] == tokens.rows[max_offset:]


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks, mixing in each chunk's distance from the end of its span."""
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk_ids = np.cumsum(chunk_counts) - chunk_counts
    span_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    byte_offsets = (starts - 8 * first_chunk_ids)[span_ids] + 8 * np.arange(
        len(span_ids)
    )
    remaining_bytes = ends[span_ids] - byte_offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    values = uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix64(values + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA), first_chunk_ids
    )
