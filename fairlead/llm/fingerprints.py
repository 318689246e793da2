"""Order-sensitive text fingerprints that approximate edit similarity.

Implements Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).
Each k-mer is paired with its occurrence index. For every fingerprint slot, a hash function selects
the few pairs with the smallest hashes, and their k-mers are then hashed together in text order.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, arrow_udf, lit, sequence

from fairlead.llm.documents import bind
from fairlead.llm.tokens import (
    GOLDEN_GAMMA,
    hash_tuples,
    mix64,
    make_permutation_multipliers,
    iter_text_batches,
)

SLOT_DIGITS = 8

# Number of k-mers hashed across all slots at a time. Bounds memory use for long texts.
BLOCK_KMERS = 4096

# Size of the LRU cache that avoids rehashing recently seen texts.
TEXT_CACHE_SIZE = 16


def order_fingerprint(
    text: Column | str, k: int = 8, picks: int = 2, slots: int = 64
) -> Column:
    """Return the Order MinHash fingerprint of a text, encoded as eight hex digits per slot.

    The result depends only on the text, so identical texts and duplicate rows get the same
    fingerprint. Null is treated as empty, and short texts are padded to ``picks`` k-mers.

    Args:
        k: K-mer length in UTF-8 bytes, from 1 to 8.
        picks: Number of k-mers per slot. 1 ignores order; higher values penalise edits more.
    """
    return order_fingerprints(text, k=k, picks=picks, slots=slots)[0]


def order_fingerprints(
    *texts: Column | str, k: int = 8, picks: int = 2, slots: int = 64
) -> Column:
    """Return an array containing the ``order_fingerprint`` of each input column.

    The cache is shared across columns, so a text repeated in nearby rows is hashed once. This helps
    with pairs of revisions or neighbours, where one row's second text is the next row's first.
    """
    if not 1 <= k <= 8 or not 1 <= picks < BLOCK_KMERS:
        raise ValueError(
            f"k must be from 1 to 8, and picks from 1 to {BLOCK_KMERS - 1}"
        )
    multipliers = make_permutation_multipliers(slots)[:, None]

    def compute_fingerprint(data: bytes) -> str:
        kmer_hashes, occurrence_hashes = _hash_kmer_occurrences(data, k, picks)
        slot_hashes = hash_tuples(
            kmer_hashes[
                _find_min_hash_positions(occurrence_hashes, multipliers, picks)
            ].T
        )
        return slot_hashes.astype(">u4").tobytes().hex()

    @arrow_udf("array<string>")
    def fingerprints_udf(*columns: pa.Array) -> pa.Array:
        cached_fingerprint = lru_cache(TEXT_CACHE_SIZE)(compute_fingerprint)
        rows = zip(
            *(chain.from_iterable(iter_text_batches(column)) for column in columns)
        )
        return pa.array(
            [[cached_fingerprint(data) for data in row] for row in rows],
            pa.list_(pa.string()),
        )

    return fingerprints_udf(*texts)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null."""

    def compute_similarity(pair: Column) -> Column:
        length = F.length(pair[0])
        slot_width = lit(SLOT_DIGITS)

        def add_slot_match(acc: Column, pos: Column) -> Column:
            return acc + (
                pair[0].substr(pos, slot_width) == pair[1].substr(pos, slot_width)
            ).cast("int")

        return (
            aggregate(sequence(lit(1), length, slot_width), lit(0), add_slot_match)
            * slot_width
            / length
        )

    # Cast to binary for random access; substr on a string scans from the start for every slot.
    return bind(array(left, right).cast("array<binary>"), compute_similarity)


def _hash_kmer_occurrences(
    data: bytes, k: int, min_kmers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return k-mer hashes and 32-bit (k-mer, occurrence index) hashes, both in text order."""
    num_kmers = max(len(data) - k + 1, min_kmers)
    padded = data.ljust(num_kmers + 7, b"\xff")
    kmer_hashes = (
        mix64(np.ndarray(num_kmers, "<u8", padded, strides=(1,)) << 64 - 8 * k) >> 32
    )
    positions = np.arange(num_kmers, dtype=np.uint64)
    sorted_keys = np.sort(kmer_hashes << 32 | positions)
    sorted_hashes = sorted_keys >> 32
    is_first = np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
    occurrence_indices = positions - np.maximum.accumulate(positions * is_first)
    occurrence_hashes = np.empty(num_kmers, np.uint32)
    occurrence_hashes[sorted_keys.astype(np.uint32)] = mix64(
        sorted_hashes + occurrence_indices * GOLDEN_GAMMA
    )
    return kmer_hashes, occurrence_hashes


def _find_min_hash_positions(
    hashes: np.ndarray, multipliers: np.ndarray, picks: int
) -> np.ndarray:
    """Return the sorted positions of the ``picks`` smallest hashes under each permutation."""
    block_starts = range(0, len(hashes), BLOCK_KMERS)
    min_positions = np.hstack(
        [
            start + _argmin_k(hashes[start : start + BLOCK_KMERS] * multipliers, picks)
            for start in block_starts
        ]
    )
    if len(block_starts) > 1:
        min_positions = np.take_along_axis(
            min_positions, _argmin_k(hashes[min_positions] * multipliers, picks), axis=1
        )
    return np.sort(min_positions)


def _argmin_k(values: np.ndarray, picks: int) -> np.ndarray:
    """Return the column indices of each row's ``picks`` smallest values. Mutates ``values``."""
    row_indices = np.arange(len(values))
    min_indices = np.empty((min(picks, values.shape[1]), len(row_indices)), np.intp)
    for col_indices in min_indices:
        values.argmin(axis=1, out=col_indices)
        values[row_indices, col_indices] = np.iinfo(np.uint32).max
    return min_indices.T
