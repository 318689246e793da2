"""Test the toxicity model's held-out accuracy, sparsity and determinism.

The "insults" are nonsense words made up for these tests.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fairlead.llm import jobs
from fairlead.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from fairlead.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_records

INSULTS = ["Grumpix!", "blorg", "“snarv”", "ÉCRAX"]


def make_labelled_documents(spark, count, make_phrase):
    """Embed ``make_phrase(rng, toxic)`` in neutral text, labelling every fifth document toxic."""
    rng = random.Random(count)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 20)} {make_phrase(rng, toxic)} {generate_text(rng, 20)}",
            toxic,
        )
        for doc_id, toxic in enumerate(i % 5 == 0 for i in range(count))
    ]
    return make_documents_df(spark, rows, ", toxic boolean")


def insult(rng, toxic):
    return rng.choice(INSULTS) if toxic else ""


def gapped_phrase(rng, toxic):
    return f"you {generate_text(rng, 1 if toxic else 6)} lot"


@pytest.mark.parametrize("middle", [insult, gapped_phrase])
@pytest.mark.parametrize("shard_bytes", [10**9, 100_000])
def test_held_out_accuracy(spark, middle, shard_bytes):
    train_df = make_labelled_documents(spark, 1_500, middle)
    held_out_df = make_labelled_documents(spark, 300, middle)
    model = train_toxicity(train_df, train_df, TrainingConfig(shard_bytes=shard_bytes))
    assert (
        score_toxicity(held_out_df, model).filter("predicted != int(toxic)").count()
        <= 3
    )
    assert len(model.features) < 500


def test_scoring_is_case_insensitive_and_uses_full_text(spark):
    train_df = make_labelled_documents(spark, 1_000, insult)
    filler = "la " * 200_000
    texts = [
        "la GRUMPIX, la",
        "écrax snarv",
        "la la",
        filler,
        filler + "blorg",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), train_toxicity(train_df, train_df)
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.3 > scores[2]
    assert scores[4] > scores[3]
    assert scores[5] == scores[6] == scores[7]
    assert all(0 < score < 1 for score in scores)


def test_flags_long_texts_only_when_they_contain_a_toxic_passage(spark):
    train_df = make_labelled_documents(spark, 1_000, insult)
    rng = random.Random(5)
    rows = []
    for length in (197, 250, 2_000, 20_033):
        clean_words = generate_text(rng, length).split()
        rows.append((len(rows), " ".join(clean_words), 0))
        for position in (0, 98, length // 2, length):
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [*clean_words[:position], *INSULTS, *clean_words[position:]]
                    ),
                    1,
                )
            )
    scored_df = score_toxicity(
        make_documents_df(spark, rows, ", toxic int"),
        train_toxicity(train_df, train_df),
    )
    assert to_multiset(scored_df.select("doc_id", "predicted")) == to_multiset(
        row[::2] for row in rows
    )


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_rows(spark):
    train_df = make_labelled_documents(spark, 400, insult)
    config = TrainingConfig(max_examples=300, shard_bytes=30_000)
    invalid_df = make_documents_df(
        spark, [(None, "blorg", False), (900, "blorg", None)], ", toxic boolean"
    )
    dirty_df = with_clashing_columns(
        train_df.union(train_df).union(invalid_df)
    ).repartition(7)
    baseline_model = train_toxicity(train_df, train_df, config)
    dirty_model = train_toxicity(dirty_df, dirty_df, config)
    assert np.array_equal(baseline_model.features, dirty_model.features)
    assert np.array_equal(baseline_model.weights, dirty_model.weights)
    assert (
        score_toxicity(dirty_df, baseline_model).filter("score BETWEEN 0 AND 1").count()
        == 802
    )


def test_empty_training_set_produces_neutral_scores(spark):
    docs = make_documents_df(spark, [(1, "la"), (2, None)])
    model = train_toxicity(docs, literal_frame(spark, [], "doc_id long, toxic int"))
    assert to_multiset(score_toxicity(docs, model).select("score")) == to_multiset(
        [(0.5,)] * 2
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_labels_do_not_leak_into_scores(spark, small_folder, tmp_path):
    labels = pq.read_table(f"{small_folder}/labels.parquet").to_pylist()
    held_out_ids = {
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_folder}/documents.parquet")
    scores = collect_records(jobs.run_toxicity_scoring(spark, small_folder))
    assert {row["doc_id"] for row in scores if row["held_out"]} == held_out_ids
    assert to_multiset(jobs.run_toxicity_scoring(spark, str(tmp_path))) == to_multiset(
        scores
    )
