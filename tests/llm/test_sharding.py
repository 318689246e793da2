"""Test that shards match a bit-by-bit reference split and contain exactly the input rows."""

import random

import pytest
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from fairlead.llm.sharding import (
    ADDRESS_BITS,
    ID_BITS,
    build_directory,
    read_directory,
    find_shards_for_id,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns
from tests.support import to_multiset

MAX_SHARD_BYTES = 2_000


def split(rows, prefix=""):
    """Compute the expected shards by recursively splitting (address, size) pairs by bit prefix."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= MAX_SHARD_BYTES or len({address for address, _ in rows}) == 1:
        return (
            [
                (
                    f"b{prefix}",
                    len(prefix),
                    len(rows),
                    total_bytes,
                    total_bytes > MAX_SHARD_BYTES,
                )
            ]
            if rows
            else []
        )
    children = {
        prefix + bit: [row for row in rows if row[0][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        shard
        for child_prefix, child_rows in children.items()
        for shard in split(child_rows, child_prefix)
    ]


def get_addresses_and_sizes(docs):
    hashed_df = docs.select(xxhash64("doc_id"), xxhash64("text"), octet_length("text"))
    return [
        (
            (f"{id_hash % 2**64:064b}"[:ID_BITS] + f"{text_hash % 2**64:064b}")[
                :ADDRESS_BITS
            ],
            size or 0,
        )
        for id_hash, text_hash, size in hashed_df.collect()
    ]


def generate_rows(count):
    rng = random.Random(0)
    return [(doc_id, "é" * rng.randint(1, 150)) for doc_id in range(count)]


def test_shards_match_reference_split_and_round_trip(spark, tmp_path):
    rows = generate_rows(200) + [
        (1_000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, f"{i:100}") for i in range(60)] + [(-1, "same" * 50)] * 20
    docs = with_clashing_columns(make_documents_df(spark, rows))
    written_df = write_shards(docs, str(tmp_path), MAX_SHARD_BYTES)
    directory = read_directory(spark, str(tmp_path))
    expected = split(get_addresses_and_sizes(docs))

    assert to_multiset(directory) == to_multiset(expected)
    assert sorted(size for *_, size, oversized in expected if oversized) == [
        4_000,
        5_000,
    ]
    assert to_multiset(written_df.drop("shard")) == to_multiset(docs.drop("shard"))
    assert to_multiset(written_df.groupBy("shard").count()) == to_multiset(
        (row[0], row[2]) for row in expected
    )
    for name, *_, oversized in expected:
        assert (
            oversized or len(list(tmp_path.glob(f"rows/shard={name}/*.parquet"))) == 1
        )
    for doc_id in (7, None):
        expected_shards_df = (
            written_df.filter(col("doc_id").eqNullSafe(doc_id))
            .select("shard")
            .distinct()
        )
        assert to_multiset(
            find_shards_for_id(directory, lit(doc_id).cast("long")).select("shard")
        ) == to_multiset(expected_shards_df)


def test_adding_rows_only_splits_existing_shards(spark):
    def get_shard_assignments(count):
        docs = make_documents_df(spark, generate_rows(count))
        located_df = build_directory(docs, MAX_SHARD_BYTES).locate(docs)
        return dict(located_df.select("row.doc_id", "entry.shard").collect())

    before = get_shard_assignments(200)
    after = get_shard_assignments(230)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 100


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (2, [("b", 0, 2, MAX_SHARD_BYTES, False)])]
)
def test_no_split_when_empty_or_exactly_at_size_limit(spark, tmp_path, count, expected):
    docs = make_documents_df(spark, enumerate(["x" * 1_000] * count))
    assert write_shards(docs, str(tmp_path), MAX_SHARD_BYTES).count() == count
    assert to_multiset(read_directory(spark, str(tmp_path))) == to_multiset(expected)
