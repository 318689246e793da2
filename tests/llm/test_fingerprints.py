"""Test Order MinHash against a reference implementation and for sensitivity to edits and order."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fairlead.llm.fingerprints import (
    BLOCK_KMERS,
    fingerprint_similarity,
    order_fingerprint,
    order_fingerprints,
)
from fairlead.llm.tokens import (
    GOLDEN_GAMMA,
    hash_tuples,
    mix64,
    make_permutation_multipliers,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, evaluate_expression


def mix_hash(value):
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def reference_fingerprint(text, k, picks, slots):
    data = (text or "").encode().ljust(k + picks - 1, b"\xff")
    occurrences, kmers = Counter(), []
    for offset in range(len(data) - k + 1):
        kmer = (
            mix_hash(int.from_bytes(data[offset : offset + k], "little") << 64 - 8 * k)
            >> 32
        )
        kmers.append((offset, kmer, mix_hash(kmer + occurrences[kmer] * GOLDEN_GAMMA)))
        occurrences[kmer] += 1
    fingerprint = ""
    for multiplier in make_permutation_multipliers(slots).tolist():
        smallest_kmers = sorted(kmers, key=lambda kmer: kmer[2] * multiplier % 2**32)[
            :picks
        ]
        kmer_hashes = np.array(
            [[kmer] for _, kmer, _ in sorted(smallest_kmers)], np.uint64
        )
        fingerprint += f"{hash_tuples(kmer_hashes)[0] % 2**32:08x}"
    return fingerprint


def compute_similarities(spark, original, candidates, **settings):
    pair = (lit(original), "x")
    fingerprints = (order_fingerprint(text, slots=512, **settings) for text in pair)
    similarities = evaluate_expression(
        spark, fingerprint_similarity(*fingerprints), candidates
    )
    return [similarities[text] for text in candidates]


@pytest.mark.parametrize(("k", "picks"), [(8, 2), (2, 3)])
def test_fingerprints_match_reference(spark, k, picks):
    long_text = (
        generate_text(random.Random(0), 3_000).encode("ascii", "ignore").decode()
    )
    texts = [*EDGE_CASE_TEXTS, long_text, long_text[: BLOCK_KMERS + k]]
    expected = {text: reference_fingerprint(text, k, picks, 8) for text in texts}
    assert (
        evaluate_expression(spark, order_fingerprint("x", k, picks, slots=8), texts)
        == expected
    )


def test_fingerprints_multiple_columns_with_shared_texts(spark):
    texts = [None, "", *(generate_text(random.Random(seed), 30) for seed in range(40))]
    pairs = list(zip(texts, texts[1:])) * 2
    df = spark.createDataFrame(pairs, "old string, new string").coalesce(1)
    actual = [
        row[0] for row in df.select(order_fingerprints("old", "new", slots=8)).collect()
    ]
    assert actual == [
        [reference_fingerprint(text, 8, 2, 8) for text in pair] for pair in pairs
    ]


def test_similarity_decreases_with_edit_rate(spark):
    rng = random.Random(1)
    text = generate_text(rng, 2_000)
    # Synthetic copies, deliberately corrupted for this test.
    edit_rates = (0.003, 0.02, 0.08)
    edited = [
        "".join("#" if rng.random() < rate else c for c in text) for rate in edit_rates
    ]
    identical_score, *edited_scores, unrelated_score = compute_similarities(
        spark, text, [text, *edited, generate_text(rng, 2_000)]
    )
    assert (
        identical_score
        == 1
        > edited_scores[0]
        > edited_scores[1]
        > edited_scores[2]
        > unrelated_score
    )
    assert unrelated_score < 0.02


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    rng = random.Random(2)
    passages = [generate_text(rng, 400) for _ in range(10)]
    text = " ".join(passages)
    reordered = " ".join(reversed(passages))
    reordered_score, doubled_score = compute_similarities(
        spark, text, [reordered, text + text], picks=1
    )
    assert reordered_score > 0.95
    assert doubled_score == pytest.approx(0.5, abs=0.08)
    assert compute_similarities(spark, text, [reordered])[0] < 0.25


def test_handles_edge_case_inputs(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(1, ""), (1, ""), (None, None)])
    )
    assert list(to_multiset(docs.select(order_fingerprint("text"))).values()) == [3]
    assert docs.limit(0).select(order_fingerprint("text")).count() == 0
    assert evaluate_expression(
        spark, fingerprint_similarity(order_fingerprint("x"), "x"), [None]
    ) == {None: None}
    with pytest.raises(ValueError):
        order_fingerprint("text", k=9)
