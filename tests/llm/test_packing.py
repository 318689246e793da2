"""Test that every token is packed once, with little padding and the lowest-cost sequence lengths."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from fairlead.llm.packing import SEQUENCE_COSTS, fill_sequences, pack_sequences
from fairlead.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    tokenize,
)
from tests.support import to_multiset, collect_records


def run_packing(spark, rows, num_partitions=2, **settings):
    docs = literal_frame(spark, rows, "doc_id long, n long").repartition(num_partitions)
    return collect_records(pack_sequences(docs, length=col("n"), **settings))


def get_contiguous_length(pieces, offset_field):
    """Return the total length of the pieces, asserting that there are no gaps or overlaps."""
    end = 0
    for piece in sorted(pieces, key=lambda piece: piece[offset_field]):
        assert piece[offset_field] == end
        end += piece["length"]
    return end


def test_packing_matches_hand_computed_example(spark):
    # Length 10 is cheapest per token. 13 needs capacity 16, 2 fits best with 8, and the
    # sequence holding 4 is downsized to capacity 5.
    rows = [(length, length) for length in (13, 8, 7, 4, 3, 2)]
    pieces = run_packing(spark, rows, costs={5: 6, 10: 10, 16: 20})
    columns = ("doc_id", "sequence_id", "position", "capacity", "filled")
    assert to_multiset(
        [piece[name] for name in columns] for piece in pieces
    ) == to_multiset(
        [(13, 0, 0, 16, 16), (3, 0, 13, 16, 16), (8, 1, 0, 10, 10), (2, 1, 8, 10, 10)]
        + [(7, 2, 0, 10, 7), (4, 3, 0, 5, 4)]
    )


@pytest.mark.parametrize("pool_pieces", [20_000, 1_000])
def test_packs_every_token_once_with_little_padding(spark, pool_pieces):
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(4_000)]
    lengths += [8_192, 8_193, 16_384, 1_000_000]
    rows = [*enumerate(lengths), *[(0, lengths[0])] * 2_000]
    pieces = run_packing(spark, rows, pool_pieces=pool_pieces)

    by_copy = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_copy[piece["doc_id"], piece["copy"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    assert to_multiset(
        (key[0], get_contiguous_length(doc_pieces, "start"))
        for key, doc_pieces in by_copy.items()
    ) == to_multiset(rows)
    assert len(pieces) == sum(-(-length // 8_192) for _, length in rows)
    for sequence_pieces in by_sequence.values():
        filled = get_contiguous_length(sequence_pieces, "position")
        min_capacity = min(size for size in SEQUENCE_COSTS if size >= filled)
        assert {(piece["capacity"], piece["filled"]) for piece in sequence_pieces} == {
            (min_capacity, filled)
        }
    total_capacity = sum(
        sequence_pieces[0]["capacity"] for sequence_pieces in by_sequence.values()
    )
    assert sum(length for _, length in rows) > 0.98 * total_capacity
    assert to_multiset(
        run_packing(spark, rows[::-1], 5, pool_pieces=pool_pieces)
    ) == to_multiset(pieces)


@pytest.mark.usefixtures("as_if_large")
def test_fill_sequences_preserves_all_document_tokens(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(60)),
        generate_text(rng, 5_000),
    ]
    rows = [
        *enumerate(texts),
        *[(0, "often the same")] * 30,
        (None, "a b"),
        (None, "c d"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))

    actual = []
    for sequence in fill_sequences(docs, {16: 17, 64: 65}).collect():
        assert (
            get_contiguous_length(sequence.pieces, "position")
            == len(sequence.tokens)
            <= sequence.capacity
        )
        actual += [
            (doc_id, start, " ".join(sequence.tokens[position : position + length]))
            for position, doc_id, start, length in sequence.pieces
        ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, start, " ".join(tokenize(text)[start : start + 64]))
        for doc_id, text in rows
        for start in range(0, len(tokenize(text)), 64)
    )


def test_fill_sequences_accepts_custom_token_column(spark):
    rows = [(1, [7, 8, 9]), (2, [5]), (3, None), (4, [])]
    docs = literal_frame(spark, rows, "doc_id long, ids array<int>")
    assert fill_sequences(docs, {4: 1}, col("ids")).collect() == [
        (0, 4, [7, 8, 9, 5], [(0, 1, 0, 3), (3, 2, 0, 1)])
    ]
    assert fill_sequences(docs.limit(0), tokens=col("ids")).count() == 0


def test_handles_edge_case_inputs(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(None, "a b"), (1, None), (2, " "), (2, " ")])
    )
    unassigned_fields = (0, 0, None, None, None, None)
    assert to_multiset(pack_sequences(docs)) == to_multiset(
        [
            (None, 0, 0, 2, 0, 0, 512, 2),
            (1, 0, *unassigned_fields),
            (2, 0, *unassigned_fields),
            (2, 1, *unassigned_fields),
        ]
    )
    assert pack_sequences(docs.filter("doc_id = 1")).count() == 1
    assert pack_sequences(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack_sequences(docs, costs={})
