"""Test the Jaccard join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from fairlead.llm import jaccard_join, jobs
from fairlead.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    tokenize,
)
from tests.support import to_multiset


def brute_force_jaccard_join(rows):
    shingles = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for doc_id, text in rows
        if (tokens := tokenize(text))
    }
    adjacency = {doc_id: [] for doc_id, _ in rows}
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if 5 * intersection_size >= 4 * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        ):
            adjacency[a].append(b)
            adjacency[b].append(a)
    cluster_ids = {}
    for root_id in sorted(adjacency):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbours))
        for doc_id, neighbours in adjacency.items()
    ]


def apply_random_edits(rng, text, num_edits):
    """Return a synthetic near-duplicate with ``num_edits`` random tokens replaced by typos."""
    tokens = tokenize(text)
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"typo{rng.randrange(3)}"
    return " ".join(tokens)


@pytest.mark.usefixtures("no_shortcuts")
@pytest.mark.parametrize("block_texts", [512, 16])
def test_matches_brute_force_on_dense_cluster_chain_and_duplicates(spark, block_texts):
    rng = random.Random(0)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(150)),
        *chain,
        *[long_text, apply_random_edits(rng, long_text, 300), long_text[:100_000]],
        *(f"{base_text[:200]} {generate_text(rng, 15)}" for _ in range(40)),
        *EDGE_CASE_TEXTS * 2,
        "two \n words",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = cluster_similar_documents(
        make_documents_df(spark, rows), SimilarityConfig(block_texts=block_texts)
    )
    assert to_multiset(actual) == to_multiset(brute_force_jaccard_join(rows))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of texts that each join sends for verification."""
    counts = []

    def count_and_verify(tiles, config, verify=jaccard_join._verify):
        counts.append(tiles.count())
        return verify(tiles, config)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    return counts


def test_oversized_text_is_replicated_at_most_once_per_text_in_its_cell(
    spark, compared
):
    rng = random.Random(2)
    long_text = generate_text(rng, 20_000)
    rows = [(1, long_text), (2, long_text[: len(long_text) * 82 // 100])]
    actual = cluster_similar_documents(
        make_documents_df(spark, rows), SimilarityConfig(block_bytes=1_000)
    )
    assert to_multiset(actual) == to_multiset([(1, 1, 1), (2, 1, 1)])
    assert 0 < sum(compared) <= 4


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, compared):
    base_text = generate_text(random.Random(1), 200)
    near_duplicates = spark.range(20_000).select(
        col("id").alias("doc_id"), concat_ws(" ", lit(base_text), "id").alias("text")
    )
    assert to_multiset(cluster_similar_documents(near_duplicates).drop("doc_id")) == {
        (0, 19_999): 20_000
    }
    assert sum(compared) < 20_000


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (
            10 * group + doc_index,
            " ".join(f"w{group}-{i}" for i in range(num_ngrams + 4)),
        )
        for group, sizes in enumerate([(100, 80), (100, 79)])
        for doc_index, num_ngrams in enumerate(sizes)
    ]
    expected = [(0, 0, 1), (1, 0, 1), (10, 10, 0), (11, 11, 0)]
    assert to_multiset(
        cluster_similar_documents(make_documents_df(spark, rows))
    ) == to_multiset(expected)


def test_clustering_job_matches_brute_force_on_full_corpus(spark, small_folder):
    table = pq.read_table(f"{small_folder}/documents.parquet").to_pydict()
    expected = brute_force_jaccard_join(list(zip(table["doc_id"], table["text"])))
    assert to_multiset(
        jobs.run_similarity_clustering(spark, small_folder)
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_within_hash_budget(threshold):
    num_bands, rows_per_band = SimilarityConfig(
        threshold, recall=0.99, max_hashes=128
    ).banding()
    assert num_bands * rows_per_band <= 128
    assert 1 - (1 - threshold**rows_per_band) ** num_bands >= 0.99


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="can't reach"):
        SimilarityConfig(0.1, max_hashes=8).banding()


def test_handles_edge_case_inputs(spark):
    rows = [
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (4, "c"),
        (None, "d"),
        (5, None),
        (6, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    assert to_multiset(cluster_similar_documents(docs)) == to_multiset(
        [
            (None, 4, 2),
            (4, 4, 2),
            (4, 4, 2),
            (4, 4, 0),
            (None, None, 0),
            (5, 5, 0),
            (6, 6, 0),
        ]
    )
    assert to_multiset(drop_near_duplicates(docs, ["node"])) == to_multiset(
        (*row, "extra") for row in rows[2:]
    )
    assert cluster_similar_documents(docs.limit(0)).count() == 0
