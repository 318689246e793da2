"""Partition a table into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard contains the rows whose hash address starts with its bit prefix. Only buckets above the size
limit are split on an additional bit. As a corpus grows, each shard is therefore either retained or
split, no rows move between retained shards, and a key's shard can be looked up from its hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    lpad,
    min_by,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fairlead.operators.frames import union_all
from fairlead.operators.skew import lookup_join
from fairlead.session import shuffle_partitions
from fairlead.storage.folders import checkpoint, child, glob_escape, write_parquet

# An address is the id hash followed by the text hash, so rows with the same id are
# co-located unless they are too large for one shard.
ID_BITS = 40
ADDRESS_BITS = 62

SHARD_BYTES = 64 * 2**20


@dataclass(frozen=True)
class ShardDirectory:
    """A mapping from address prefixes to shards.

    Attributes:
        levels: Lookup tables from ``slot`` to shard ``entry``, keyed by prefix length. A slot that
            is still too large is omitted from its level and resolved by the next.
    """

    levels: dict[int, DataFrame]

    def shards(self) -> DataFrame:
        """Return one row per ``shard``, with ``depth``, ``n_rows``, ``bytes`` and ``oversized``."""
        return union_all(self.levels.values()).select("entry.*").distinct()

    def locate(self, docs: DataFrame) -> DataFrame:
        """Return each input ``row`` as a struct, with its ``address`` and its shard's ``entry``."""
        located = docs.select(
            struct("*").alias("row"),
            _address().alias("address"),
            lit(None).alias("found"),
        )
        for depth, slots in self.levels.items():
            unresolved_slot = when(isnull("found"), _prefix("address", depth))
            located = lookup_join(
                located.withColumn("slot", unresolved_slot), slots, ["slot"], "left"
            )
            located = located.selectExpr(
                "row", "address", "coalesce(found, entry) AS found"
            )
        return located.selectExpr("row", "address", "found AS entry")


def build_directory(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardDirectory:
    """Split buckets until each holds at most ``shard_bytes`` of UTF-8 ``text``.

    A shard is named ``b`` followed by its bit prefix. Null ids and texts are hashed like any other
    value, and a null text counts as 0 bytes. A shard exceeds the limit only if it can't be split
    (a single large text, or duplicates of one row), and is then marked ``oversized``. Empty input
    produces no shards.
    """
    text_bytes = coalesce(octet_length("text"), lit(0))
    pending = checkpoint(
        docs.select(_address().alias("address"), text_bytes.alias("bytes"))
    )
    max_bucket_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    levels: dict[int, DataFrame] = {}
    depth = -1
    while True:
        # Each pass tries several prefix lengths and at least doubles the depth, to limit passes.
        extra_bits = math.ceil(math.log2(max(max_bucket_bytes / shard_bytes, 1))) + 2
        min_depth = depth + 1
        depth = min(depth + max(extra_bits, depth), ADDRESS_BITS)
        slotted_rows = pending.withColumn("slot", _prefix("address", depth))
        slots = checkpoint(
            _resolve_shard_slots(slotted_rows, min_depth, depth, shard_bytes)
        )
        levels[depth] = slots.filter("entry IS NOT NULL").select("slot", "entry")
        unresolved_slots = slots.filter("entry IS NULL")
        max_bucket_bytes = unresolved_slots.agg(F.max("bytes")).first()[0]
        if max_bucket_bytes is None:
            return ShardDirectory(levels)
        pending = checkpoint(
            lookup_join(
                slotted_rows, unresolved_slots.select("slot"), ["slot"], "left_semi"
            )
        )


def write_shards(
    docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under ``rows``, and the shard listing under ``directory``.

    All rows and columns are written, including duplicate rows. An existing ``shard`` column is
    overwritten. An oversized shard is written by multiple tasks, so it may have several files. See
    ``build_directory`` for edge cases.

    Returns:
        The rows read back from storage, with their ``shard``.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, shard_bytes)
    # Give each task an equal range of the address space to roughly balance the bytes written.
    num_partitions = shuffle_partitions(spark)
    range_start = expr(
        f"shiftright(address, {ADDRESS_BITS} - entry.depth) / pow(2, entry.depth)"
    )
    salt = when(col("entry.oversized"), spark_partition_id()).otherwise(0)
    sharded = (
        directory.locate(docs.drop("shard"))
        .select(
            "row",
            "entry.shard",
            (range_start * num_partitions + salt).cast("int").alias("writer"),
        )
        .repartitionById(num_partitions, "writer")
        .select("row.*", "shard")
    )
    write_parquet(sharded, child(path, "rows"), "shard")
    write_parquet(directory.shards(), child(path, "directory"))
    return spark.read.schema(sharded.schema).parquet(glob_escape(child(path, "rows")))


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard listing that ``write_shards`` wrote under ``path``."""
    return spark.read.parquet(glob_escape(child(path, "directory")))


def find_shards_for_id(directory: DataFrame, doc_id: Column) -> DataFrame:
    """Return the shards that may contain ``doc_id``, a literal of the id column's type."""
    id_shard_name = _shard_name(_id_hash(doc_id), lit(ID_BITS))
    return directory.filter(
        id_shard_name.startswith(col("shard")) | col("shard").startswith(id_shard_name)
    )


def _id_hash(doc_id: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(doc_id), 64 - ID_BITS)


def _address() -> Column:
    text_bits = ADDRESS_BITS - ID_BITS
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - text_bits)
    return shiftleft(_id_hash("doc_id"), text_bits).bitwiseOR(text_hash)


def _prefix(address: str, depth: int) -> Column:
    return shiftright(address, ADDRESS_BITS - depth)


def _shard_name(prefix: Column, depth: Column) -> Column:
    return concat(lit("b"), lpad(F.bin(prefix), depth, lit("0")))


def _resolve_shard_slots(
    slotted_rows: DataFrame, min_depth: int, max_depth: int, shard_bytes: int
) -> DataFrame:
    """Map each ``slot`` to the ``entry`` of its shallowest bucket that needs no split, or null."""
    slots = slotted_rows.groupBy("slot").agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("n_rows"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    slot_prefixes = (
        checkpoint(slots)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .withColumn("prefix", expr(f"shiftright(slot, {max_depth} - depth)"))
    )
    bucket_bytes = F.sum("bytes")
    entry = struct(
        _shard_name(col("prefix"), col("depth")).alias("shard"),
        "depth",
        F.sum("n_rows").alias("n_rows"),
        bucket_bytes.alias("bytes"),
        (bucket_bytes > shard_bytes).alias("oversized"),
    )
    is_final = (bucket_bytes <= shard_bytes) | (F.min("lowest") == F.max("highest"))
    final_buckets = (
        slot_prefixes.groupBy("depth", "prefix")
        .agg(when(is_final, entry).alias("entry"))
        .dropna()
    )
    return (
        slot_prefixes.join(final_buckets, ["depth", "prefix"], "left")
        .groupBy("slot", "bytes")
        .agg(min_by("entry", "entry.depth").alias("entry"))
    )
