"""Verify cliques of near-duplicate texts without pairwise comparisons.

Two sets have a Jaccard similarity of at least t if and only if their symmetric difference is at
most (1 - t) / (1 + t) of their summed sizes. By the triangle inequality, they meet the threshold if
each differs from a centroid set by at most that fraction of its own size. The choice of centroid
affects recall but never correctness, so the n-grams found in a majority of a small sample suffice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, xxhash64

from fairlead.llm.shingles import iter_shingle_sets
from fairlead.operators.ranking import top_k
from fairlead.operators.skew import lookup_join

CONSENSUS_SAMPLE_SIZE = 15


def verify_clique_members(
    candidates: DataFrame, threshold: float, ngram: int
) -> DataFrame:
    """Return the rows whose ``text`` is guaranteed to belong to their candidate ``clique``."""
    radius = (1 - threshold) / (1 + threshold)

    @arrow_udf("array<long>")
    def compute_centroids(groups: pa.Array) -> pa.Array:
        centroids = []
        for texts in groups:
            shingles, counts = np.unique_counts(
                np.concatenate([*iter_shingle_sets(texts.values, ngram)])
            )
            centroids.append(shingles[2 * counts > len(texts)])
        return pa.array(centroids, pa.list_(pa.int64()))

    @arrow_udf("boolean")
    def is_within_radius(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        mask = [
            len(np.setxor1d(shingles, centroid.values, assume_unique=True))
            <= radius * len(shingles)
            for shingles, centroid in zip(iter_shingle_sets(texts, ngram), centroids)
        ]
        return pa.array(mask, pa.bool_())

    samples = top_k(
        candidates.select("clique", "text"),
        CONSENSUS_SAMPLE_SIZE,
        [xxhash64("text")],
        by=["clique"],
    )
    centroids = samples.groupBy("clique").agg(
        compute_centroids(collect_list("text")).alias("centre")
    )
    return (
        lookup_join(candidates, centroids, ["clique"])
        .filter(is_within_radius.asNondeterministic()("text", "centre"))
        .drop("centre")
    )
