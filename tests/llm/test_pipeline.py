"""Test that each corpus pipeline stage processes the output of the previous stage."""

import random
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    tokenize,
)
from tests.support import to_multiset

METADATA_COLUMNS = ", lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, trusted_ids):
    rows_with_metadata = [
        (doc_id, text, "en", source, len(text or "")) for doc_id, text, source in rows
    ]
    docs = make_documents_df(spark, rows_with_metadata, METADATA_COLUMNS)
    with_clashing_columns(docs).write.parquet(str(folder / "documents.parquet"))
    labels = pa.table({"doc_id": trusted_ids, "quality": [1] * len(trusted_ids)})
    schema = pa.schema({"doc_id": "int64", "quality": "int32"})
    pq.write_table(labels.cast(schema), folder / "labels.parquet")
    return str(folder)


def test_junk_and_duplicates_are_removed_by_expected_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [
        "\n".join(generate_text(rng, 15) for _ in range(12)) for _ in range(40)
    ]
    single_line_text = generate_text(rng, 200)
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in enumerate([*clean_texts, single_line_text])
    ]
    injected_texts = {
        # Synthetic low-quality text.
        100: generate_text(rng, 400).replace(" ", " *** "),
        101: "buy now " * 50,
        102: clean_texts[0],
        103: f"{generate_text(rng, 300)}\n{clean_texts[1]}",
        104: f"{single_line_text} indeed",
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    rows += [(doc_id, text, "b") for doc_id, text in injected_texts.items()] + rows[:1]
    output_dir = tmp_path / "out"
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, list(range(30))), str(output_dir)
    )

    stage_outputs = [
        pq.read_table(output_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(tuple(output[0]) == corpus_pipeline.COLUMNS for output in stage_outputs)
    assert all(
        row["n_chars"] == len(row["text"]) for output in stage_outputs for row in output
    )
    filtered, line_deduped, doc_deduped = (
        {row["doc_id"]: row["text"] for row in output} for output in stage_outputs[:3]
    )
    assert set(filtered) == {*range(41), 102, 103, 104}
    assert set(line_deduped) == {*range(41), 103, 104}
    assert len(line_deduped[103]) < len(filtered[103])
    assert doc_deduped == {
        **dict(enumerate([*clean_texts, single_line_text])),
        103: line_deduped[103],
    }

    token_counts = [
        (row["doc_id"], len(tokenize(row["text"])), row["source"])
        for row in stage_outputs[3]
    ]
    total_tokens = sum(len(tokenize(text)) for text in doc_deduped.values())
    assert (
        abs(
            sum(count for _, count, source in token_counts if source == "a")
            - total_tokens * 5 / 7
        )
        <= 100
    )
    assert to_multiset(packed_df.select("doc_id", "length")) == to_multiset(
        row[:2] for row in token_counts
    )


def test_packing_stage_writes_every_token_to_its_sequence(spark, tmp_path):
    rng = random.Random(2)
    texts = [generate_text(rng, length) for length in (9_000, 3_000, 700, 700, 40, 1)]
    rows, (_, stage) = [*enumerate(texts), (2, texts[2])], corpus_pipeline.STAGES[-1]
    stage(spark, make_documents_df(spark, rows), "").write.parquet(
        str(tmp_path / "out")
    )
    chunks = pq.read_table(tmp_path / "out").to_pylist()
    for chunk in chunks:
        assert (
            chunk["tokens"]
            == tokenize(texts[chunk["doc_id"]])[chunk["start"] :][: chunk["length"]]
        )
    written_tokens = []
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk["sequence_id"]):
        sequence = []
        for chunk in sequence_chunks:
            assert chunk["position"] == len(sequence)
            sequence += chunk["tokens"]
        assert len(sequence) == chunk["filled"] <= chunk["capacity"]
        written_tokens += sequence
    assert sorted(written_tokens) == sorted(
        token for _, text in rows for token in tokenize(text)
    )


def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path):
    text = generate_text(random.Random(1), 30)
    rows = [(None, None, None), (1, "", None), (2, text, None), (2, text, None)]
    folder = write_corpus(spark, tmp_path, rows, [2])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    row_counts = {
        name: stage(spark, docs, folder).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert row_counts == dict(
        quality_rules=2, line_dedup=3, jaccard_join=3, mixing=2, packing=4
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    folder = write_corpus(
        spark, tmp_path, [(doc_id, "text", "a") for doc_id in range(4)], []
    )
    output_dir = str(tmp_path / "out")
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise InterruptedError
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, output_dir)
    resumed_df = corpus_pipeline.run(spark, folder, output_dir, resume=True)
    assert resumed_df.select("doc_id").collect() == [(3,)]
    assert started_stages == [0, 1, 1, 2]
    corpus_pipeline.run(spark, folder, output_dir)
    assert started_stages[4:] == [0, 1, 2]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
