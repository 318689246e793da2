"""Task-local routines of the Jaccard similarity join, applied to a batch or block of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fairlead.llm.tokens import (
    Tokens,
    hash_tuples,
    ngrams,
    make_permutation_multipliers,
    iter_text_batches,
    tokenize,
)

# The number of a block's n-grams compared per matrix multiplication.
PRODUCT_COLUMNS = 4096


def build_shingles(texts: list[bytes], n: int) -> Tokens:
    """Build word n-grams, padding texts under ``n`` words with a sentinel that no text contains."""
    padded_texts = [
        text + b" \xff" * (n - len(text.split(maxsplit=n))) for text in texts
    ]
    return ngrams(tokenize(padded_texts), range(n))


def iter_shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the distinct word n-gram hashes of each text as signed integers."""
    for batch in iter_text_batches(texts):
        hashes, row_ids = build_shingles(batch, n)
        yield from map(
            np.unique,
            np.split(hashes.view(np.int64), np.diff(row_ids).nonzero()[0] + 1),
        )


def compute_band_hashes(
    texts: list[bytes], n: int, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one hash per text and LSH band from the band index and its MinHash values."""
    hashes, row_ids = build_shingles(texts, n)
    values = hashes.astype(np.uint32)
    row_offsets = np.searchsorted(row_ids, np.arange(len(texts)))
    minhashes = [
        np.minimum.reduceat(values * multiplier, row_offsets)
        for multiplier in make_permutation_multipliers(num_bands * rows_per_band)
    ]
    signatures = np.reshape(minhashes, (rows_per_band, num_bands, len(texts)))
    return hash_tuples(
        signatures, seed=np.arange(num_bands, dtype=np.uint64)[:, None]
    ).T


def compute_jaccard_matrix(
    texts: list[bytes], n: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise n-gram Jaccard similarity of texts at the ``left`` and ``right`` indices."""
    hashes, row_ids = build_shingles(texts, n)
    order = np.argsort(hashes, kind="stable")
    hashes, row_ids = hashes[order], row_ids[order]
    is_new_hash = np.r_[True, hashes[1:] != hashes[:-1]]
    is_distinct = is_new_hash | np.r_[True, row_ids[1:] != row_ids[:-1]]
    is_new_hash = is_new_hash[is_distinct]
    row_ids = row_ids[is_distinct]
    set_sizes = np.bincount(row_ids, minlength=len(texts))

    # Skip n-grams that occur in only one text, since they contribute to no intersection.
    is_shared = ~(is_new_hash & np.r_[is_new_hash[1:], True])
    column_ids = np.cumsum(is_new_hash[is_shared]) - 1
    row_ids = row_ids[is_shared]
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, column_ids.max(initial=-1) + 1, PRODUCT_COLUMNS):
        chunk = slice(*np.searchsorted(column_ids, [start, start + PRODUCT_COLUMNS]))
        incidence = np.zeros(
            (len(texts), column_ids[chunk][-1] - start + 1), np.float32
        )
        incidence[row_ids[chunk], column_ids[chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )


def find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component.

    ``src`` and ``dst`` are indices into ``nodes`` and must list every edge in both directions.
    """
    order = np.argsort(nodes)
    labels = np.argsort(order)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[order[labels]]
    return nodes[order[labels]]
