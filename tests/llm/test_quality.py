"""Test that quality metrics match a Python reference and log ratios separate junk from prose."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fairlead.llm import jobs
from fairlead.llm.quality import METRIC_COLUMNS, fit_log_ratios, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    tokenize,
)
from tests.support import to_multiset, get_physical_plan

ZERO_WEIGHTS = np.zeros(16)


def reference_quality_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    phrase = generate_text(rng, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *[phrase] * 3,
        *("so " * count for count in (7, 8, 9, 19, 20)),
        "<b>#1</b> 100% *** | $5 & up",
        "\n".join(generate_text(rng, 50) for _ in range(3_000))
        + f" {phrase}\n{phrase}",
        *("".join(rng.choices(["a ", "b\n", "\t"], k=90)) for _ in range(40)),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, enumerate(texts)), ZERO_WEIGHTS
    )
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert to_multiset(
        quality_df.select("doc_id", *METRIC_COLUMNS, "base_failed")
    ) == to_multiset(expected)


@pytest.mark.parametrize(("others", "kept"), [(42, True), (41, False)])
def test_thirty_percent_repetition_limit_is_inclusive(spark, others, kept):
    phrase = " ".join(f"r{i}" for i in range(9))
    text = " ".join([phrase, *(f"w{i}" for i in range(others)), phrase])
    assert (
        evaluate_quality(make_documents_df(spark, [(1, text)]), ZERO_WEIGHTS)
        .first()
        .kept
        == kept
    )


def test_log_ratio_matches_unhashed_reference(spark):
    raw_texts = ["a b a", "a c !", "c ! c !", None]
    trusted_texts = ["a b a", "b a"]

    def extract_ngrams(text):
        return [*tokenize(text), *zip(tokenize(text), tokenize(text)[1:])]

    raw_counts, trusted_counts = (
        Counter(sum(map(extract_ngrams, texts), []))
        for texts in (raw_texts, trusted_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((trusted_counts[ngram] + 1) / (count * scale + 1))
        for ngram, count in raw_counts.items()
    }
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text)))
        / max(len(extract_ngrams(text)), 1)
        for text in raw_texts
    ]

    docs = make_documents_df(spark, enumerate(raw_texts))
    model = fit_log_ratios(
        docs, make_documents_df(spark, enumerate(trusted_texts)), prior=1
    )
    quality_df = evaluate_quality(docs, model, threshold=0.0, min_words=0)
    assert to_multiset(quality_df.select("doc_id", "log_ratio", "kept")) == to_multiset(
        (doc_id, log_ratio, log_ratio >= 0) for doc_id, log_ratio in enumerate(expected)
    )


def test_classifies_held_out_documents_accurately(spark, medium_folder):
    docs, labels = (
        jobs.read_table(spark, medium_folder, name) for name in ("documents", "labels")
    )
    quality_df = jobs.evaluate_quality_from_labels(
        docs, labels.filter("doc_id % 2 = 0")
    )
    held_out_df = quality_df.join(labels, "doc_id").filter(
        "doc_id % 2 = 1 AND n_words >= 20"
    )
    pass_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rate_by_label[1] >= 0.98
    assert pass_rate_by_label[0] <= 0.1


def test_handles_empty_input_nulls_duplicates_and_extra_columns(spark):
    text = generate_text(random.Random(1), 30)
    docs = with_clashing_columns(
        make_documents_df(spark, [(1, text), (1, text), (None, None)])
    )
    empty_df = docs.limit(0)
    assert not fit_log_ratios(docs, empty_df).any()
    assert evaluate_quality(empty_df, fit_log_ratios(empty_df, docs)).count() == 0
    quality_df = evaluate_quality(docs, ZERO_WEIGHTS).select(
        "doc_id", "n_words", "kept", "size"
    )
    assert to_multiset(quality_df) == to_multiset(
        [(1, 30, True, "extra")] * 2 + [(None, 0, False, "extra")]
    )


def test_filtering_computes_metrics_once_without_shuffle(spark, small_folder):
    docs = jobs.read_table(spark, small_folder, "documents")
    plan = get_physical_plan(evaluate_quality(docs, ZERO_WEIGHTS).filter("kept"))
    assert plan.count("measure(") == 1
    assert "Exchange" not in plan
