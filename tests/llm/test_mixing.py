"""Test that source mixing meets its targets, samples without bias and is reproducible."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from fairlead.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_clashing_columns,
    tokenize,
)
from tests.support import to_multiset, collect_records


def make_documents_with_source(spark, rows):
    return make_documents_df(spark, rows, ", source string")


def reference_targets(sizes, weights):
    """Compute targets by repeatedly capping sources at 3x their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * size_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


@pytest.mark.parametrize("fan_in", [64, 8])
def test_each_source_is_within_half_a_document_of_target(spark, fan_in):
    rng = random.Random(0)
    doc_counts = {"": 3, "B": 40, "a": 450, "b": 90, "é": 1, None: 200}
    texts = [
        ("w " * rng.randint(1, 80), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [(text, "B") for text in EDGE_CASE_TEXTS]
    docs = make_documents_with_source(
        spark, [(doc_id, *row) for doc_id, row in enumerate(texts)]
    )
    weight = round_robin_weights([5, 2, 1])
    config = MixConfig(fan_in=fan_in)
    plan = collect_records(plan_mix(docs, weight, config))

    assert sorted((row["doc_id"], row["size"]) for row in plan) == [
        (doc_id, len(tokenize(text))) for doc_id, (text, _) in enumerate(texts)
    ]
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(
        sizes, dict(zip(doc_counts, [5, 2, 1] * 2))
    ).items():
        rows, sampling_rate = by_source[source], target / sizes[source]
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in rows)
        assert all(
            abs(row["copies"] - sampling_rate) < 1 for row in rows if row["size"]
        )
        assert not any(row["copies"] for row in rows if not row["size"])
        assert abs(sum(row["size"] * row["copies"] for row in rows) - target) <= 40
    assert to_multiset(plan_mix(docs.repartition(5), weight, config)) == to_multiset(
        plan
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(pow(10, id % 3))) AS text", "'only' AS source"
    )
    first_plan, second_plan = (
        plan_mix(docs, lit(1), MixConfig(budget=1.3, seed=seed)) for seed in (1, 2)
    )
    for _, avg_copies in first_plan.groupBy("size").avg("copies").collect():
        assert avg_copies == pytest.approx(1.3, abs=0.025)
    assert to_multiset(first_plan) != to_multiset(second_plan)


def test_mix_upsamples_whole_rows_and_excludes_sources_without_weight(spark):
    rows = [
        (1, "a b", "rare"),
        (1, "a b", "rare"),
        (None, "c", None),
        (3, "w " * 300_000, "web"),
    ]
    docs = with_clashing_columns(
        make_documents_with_source(spark, [*rows, (4, None, "empty")])
    )
    mixed = mix_sources(docs, weights_by_name({"rare": 1, None: 1, "empty": 1}))
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.select("doc_id", "text", "source")) == to_multiset(
        rows[:3] * 3
    )


def test_plan_handles_null_and_empty_inputs(spark):
    docs = make_documents_with_source(spark, [(1, None, "a")])
    assert to_multiset(plan_mix(docs, lit(None))) == to_multiset(
        [(1, "a", 0, 0, 0.0, 0)]
    )
    assert plan_mix(docs.limit(0), lit(1)).count() == 0
