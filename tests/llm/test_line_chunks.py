"""Test content-defined chunking, and check chunk deduplication against a text-based reference."""

import random

import pytest
from pyspark.sql.functions import lit, transform

from fairlead.llm import line_chunks as chunking
from fairlead.llm.line_chunks import line_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    tokenize,
)
from tests.support import to_multiset, evaluate_expression, get_physical_plan

pytestmark = pytest.mark.usefixtures("no_shortcuts")


def generate_lines(seed, count):
    rng = random.Random(seed)
    return [generate_text(rng, 6) for _ in range(count)]


def get_cleaned_texts(spark, texts):
    cleaned = remove_repeated_chunks(make_documents_df(spark, enumerate(texts)))
    return [row.text for row in sorted(cleaned.collect())]


def reference_chunk_removal(spark, texts):
    chunks = evaluate_expression(spark, line_chunks("x"), texts)
    seen = set()
    cleaned_texts = []
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        for start, stop, _ in chunks[text]:
            if tuple(lines[start:stop]) in seen:
                removed_indices.update(range(start, stop))
            seen.add(tuple(lines[start:stop]))
        cleaned_texts.append(
            text
            and "\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            )
        )
    return cleaned_texts


def test_chunks_cover_all_lines_and_hashes_ignore_shifts_and_blank_lines(spark):
    lines = generate_lines(0, 300)
    texts = ["\n".join(lines), "\n".join(["one more", *lines]), "\n \n".join(lines)]
    chunks = evaluate_expression(spark, line_chunks("x"), texts)
    original_hashes, shifted_hashes, spaced_hashes = (
        [chunk.hash for chunk in chunks[text]] for text in texts
    )
    assert [chunk[:2] for chunk in chunks[texts[0]]] == [(i, i + 2) for i in range(299)]
    assert len(set(original_hashes)) == 299
    assert shifted_hashes[1:] == original_hashes
    assert spaced_hashes == original_hashes


@pytest.mark.parametrize("colliding", [False, True])
def test_removal_matches_reference_even_if_all_hashes_collide(
    spark, monkeypatch, colliding
):
    rng = random.Random(1)
    line_pool = [*generate_lines(1, 6), "", " "]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(120)
    ]
    texts += EDGE_CASE_TEXTS * 2
    expected = reference_chunk_removal(spark, texts)

    def chunk_with_constant_hash(*args):
        return transform(
            line_chunks(*args), lambda chunk: chunk.withField("hash", lit(0))
        )

    if colliding:
        monkeypatch.setattr(chunking, "line_chunks", chunk_with_constant_hash)
    assert get_cleaned_texts(spark, texts) == expected != texts


def test_removes_duplicate_passage_at_any_offset_but_keeps_single_shared_line(spark):
    passage = generate_lines("passage", 40)
    unique_lines_per_doc = [generate_lines(seed, 12) for seed in range(8)]
    doc_lines = (
        ["menu", *unique_lines[:offset], *passage, *unique_lines[offset:]]
        for offset, unique_lines in enumerate(unique_lines_per_doc, 1)
    )
    texts = ["\n".join(lines) for lines in doc_lines]
    first_text, *later_texts, duplicate_text = get_cleaned_texts(
        spark, [*texts, texts[0]]
    )
    assert (first_text, duplicate_text) == (texts[0], "")
    for text, unique_lines in zip(later_texts, unique_lines_per_doc[1:]):
        assert [line for line in text.split("\n") if line not in passage] == [
            "menu",
            *unique_lines,
        ]
        assert not set(text.split("\n")) & set(passage)


def test_fully_removes_duplicate_passages_of_two_to_eight_lines_in_different_contexts(
    spark,
):
    rng, texts, expected = random.Random(3), [], []
    for num_lines in [*range(2, 9)] * 10:
        passage = [generate_text(rng, 26) for _ in range(num_lines)]
        unique_lines = generate_lines(rng.random(), 6)
        offset = rng.randint(0, 6)
        first_text = "\n".join([generate_text(rng, 6), *passage, generate_text(rng, 6)])
        texts += [
            first_text,
            "\n".join([*unique_lines[:offset], *passage, *unique_lines[offset:]]),
        ]
        expected += [
            (first_text, []),
            ("\n".join(unique_lines), [(offset, offset + num_lines)]),
        ]
    cleaned = remove_repeated_chunks(make_documents_df(spark, enumerate(texts)))
    assert [(row.text, row.removed) for row in sorted(cleaned.collect())] == expected


def test_removes_single_duplicate_line_over_fifty_words(spark):
    rng = random.Random(4)
    long_line = generate_text(rng, 51)
    other_long_line = generate_text(rng, 51)
    short_line = generate_text(rng, 50)
    cases = [
        (f"a\n{long_line}\nb\n{short_line}\nc", f"a\n{long_line}\nb\n{short_line}\nc"),
        (f"d\n{long_line}\ne\n{short_line}\nf", f"d\ne\n{short_line}\nf"),
        (f"g\na\n{long_line}\nb\nh\n{long_line}", "g\nh"),
        (f"{other_long_line}\ni\n{other_long_line}", f"{other_long_line}\ni"),
        (long_line, ""),
        (short_line, short_line),
    ]
    assert get_cleaned_texts(spark, [text for text, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_removes_duplicated_second_half_of_long_document(spark):
    half = "\n".join(generate_lines(2, 30_000))
    (text,) = get_cleaned_texts(spark, [f"{half}\n{half}"])
    assert text.startswith(half)
    assert len(tokenize(text[len(half) :])) < 100


def test_handles_edge_case_inputs(spark):
    rows = [
        (None, "a\nb", "x"),
        (7, "a\nb", "z"),
        (7, "a\nb", "y"),
        (7, "c", None),
        (8, None, "x"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows, ", source string"))
    cleaned = remove_repeated_chunks(docs, carry=["source", "spans"]).drop("removed")
    expected = [(None, "", "x"), (7, "a\nb", "y"), (7, "c", None), (8, None, "x")]
    assert to_multiset(cleaned) == to_multiset((*row, "extra") for row in expected)
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    cleaned = remove_repeated_chunks(docs, carry=["source"])
    cleaned.collect()
    assert (
        get_physical_plan(cleaned).split("== Initial Plan ==")[0].count("FileScan") == 1
    )
