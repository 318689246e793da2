"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing with variable-sized bins (Friesen and Langston, 1986; Kang and
Park, 2003). Each piece is assigned to the open sequence, of any length, that it fits most tightly.
If none has space, a new sequence is opened at the length with the lowest cost per usable token.
Finally, each sequence is resized to the cheapest length that fits its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    collect_list,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from fairlead.llm.documents import WORD_PATTERN, word_count
from fairlead.operators.skew import busy_keys, salted_join
from fairlead.session import shuffle_partitions
from fairlead.storage.folders import checkpoint

#: Cost by sequence length: fixed overhead, a linear token term and a quadratic attention term.
SEQUENCE_COSTS = {
    size: 64 + size + size**2 / 2**16 for size in (512, 1024, 2048, 4096, 8192)
}

PIECES_PER_POOL = 20_000

_PIECE_COLUMNS = ("doc_id", "copy", "start", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "position", "capacity", "filled")


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    length: Column | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign every token of every row to exactly one sequence.

    Only documents exceeding the maximum sequence length are split, into full sequences and a
    remainder. Pieces are hashed into pools that are packed in parallel, so the result doesn't
    depend on the input partitioning. Each pool leaves at most a few sequences partially filled.

    Args:
        costs: A mapping from each allowed sequence length to the cost of one such sequence.
        length: The token count of a row. Defaults to the word count of ``text``.
        pool_pieces: The approximate number of pieces that one task packs together.

    Returns:
        One row per piece: ``doc_id``, ``copy``, its ``start`` and ``length`` in the document,
        ``sequence_id``, its ``position`` in the sequence, and the sequence's ``capacity`` and
        ``filled`` token counts. Rows with the same id (including null) and length are all packed,
        and numbered from 0 in ``copy``. A null or empty text yields one row of length 0 with no
        sequence. Length ties are broken by hash, and cost ties in favor of the shorter sequence.
        Other columns are ignored. Empty input returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    max_length = max(costs)
    token_count = greatest(
        word_count() if length is None else length.cast("long"), lit(0)
    )
    pieces = checkpoint(
        docs.groupBy("doc_id", token_count.alias("tokens"))
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "start",
            expr(f"explode(sequence(0, greatest(tokens - 1, 0), {max_length}))"),
        )
        .withColumn("length", expr(f"least(tokens - start, {max_length})"))
    )
    num_pools = math.ceil((pieces.agg(F.sum("copies")).first()[0] or 1) / pool_pieces)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("lot", "ascending")])
        lengths = pool["length"].to_numpy()
        placement = _pack_best_fit(lengths[lengths > 0].tolist(), costs)
        placement[0] += pool["pool"][0].as_py() << 32
        null_padding = pa.nulls(len(lengths) - placement.shape[1], pa.int64())
        placement_arrays = (
            pa.concat_arrays([pa.array(column), null_padding]) for column in placement
        )
        return pa.table(
            [*pool.select(_PIECE_COLUMNS).columns, *placement_arrays],
            [*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS],
        )

    # Assign a piece's copies to pools round-robin, and explode them only after the shuffle.
    pooled_pieces = (
        pieces.withColumn(
            "lane", expr(f"explode(sequence(0, least(copies, {num_pools}) - 1))")
        )
        .withColumn(
            "pool", expr(f"pmod(hash(doc_id, tokens, start) + lane, {num_pools})")
        )
        .repartition(shuffle_partitions(docs.sparkSession), "pool")
        .withColumn("copy", expr(f"explode(sequence(lane, copies - 1, {num_pools}))"))
        .select(
            "pool", *_PIECE_COLUMNS, xxhash64("tokens", *_PIECE_COLUMNS).alias("lot")
        )
    )
    schema_df = pooled_pieces.select(
        *_PIECE_COLUMNS,
        *(lit(None).cast("long").alias(name) for name in _PLACEMENT_COLUMNS),
    )
    return pooled_pieces.groupBy("pool").applyInArrow(
        pack_pool, ", ".join(map(" ".join, schema_df.dtypes))
    )


def fill_pieces(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    tokens: Column | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack rows like ``fill_sequences``, with the same arguments, but return one row per piece.

    Packing uses only the lengths. Duplicate rows are deduplicated before the join to their pieces,
    so their tokens are shuffled only once. Hot keys are salted to spread them across tasks.

    Returns:
        The columns of ``pack_sequences`` and the piece's ``tokens``. ``copy`` numbers rows with the
        same id and tokens. A row with null or empty tokens has length 0 and no sequence.
    """
    tokens = (
        regexp_extract_all("text", lit(WORD_PATTERN), 0) if tokens is None else tokens
    )
    join_key = to_json(struct("doc_id", xxhash64("tokens").alias("hash")))
    tokenized = docs.select("doc_id", tokens.alias("tokens")).withColumn(
        "key", join_key
    )
    keyed = tokenized.selectExpr("key AS doc_id", "tokens")
    placements = pack_sequences(keyed, costs, array_size("tokens"), pool_pieces)
    placements = checkpoint(placements.withColumnRenamed("doc_id", "key"))
    joined = salted_join(
        placements,
        tokenized.dropDuplicates(["key"]),
        ["key"],
        busy_keys(placements, "key"),
    )
    return joined.selectExpr(
        *_PIECE_COLUMNS,
        *_PLACEMENT_COLUMNS,
        "slice(tokens, int(start) + 1, int(length)) AS tokens",
    )


def fill_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    tokens: Column | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack rows like ``pack_sequences`` and assemble the tokens of each sequence.

    Args:
        tokens: An array of a row's tokens, such as tokenizer ids. Defaults to the words of
            ``text``. It is evaluated twice, so materialize an expensive expression first.

    Returns:
        One row per sequence: ``sequence_id``, ``capacity``, its unpadded ``tokens``, and its
        ordered ``pieces``, each with ``position``, ``doc_id``, ``start`` and ``length``, from which
        attention masks can be derived. Rows with null or empty tokens are dropped. Duplicate rows
        and rows with duplicate or null ids are all packed. Other columns are ignored. Empty input
        returns no rows.
    """
    piece_with_tokens = struct(
        struct("position", "doc_id", "start", "length").alias("piece"), "tokens"
    )
    return (
        fill_pieces(docs, costs, tokens, pool_pieces)
        .filter("length > 0")
        .groupBy("sequence_id", "capacity")
        .agg(sort_array(collect_list(piece_with_tokens)).alias("parts"))
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(parts.tokens) tokens",
            "parts.piece pieces",
        )
    )


def _pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> np.ndarray:
    """Pack descending lengths; return a row per ``_PLACEMENT_COLUMNS`` name, a column per piece."""
    sizes = sorted(costs)
    open_bins: list[tuple[int, int]] = []
    token_counts: list[int] = []
    sequence_ids, positions = [], []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, sequence_id = open_bins.pop(best_fit_index)
        else:
            candidate_sizes = sizes[bisect_left(sizes, length) :]
            _, free_space = min(
                (costs[size] / min(size, remaining_tokens), size)
                for size in candidate_sizes
            )
            sequence_id = len(token_counts)
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        positions.append(token_counts[sequence_id])
        token_counts[sequence_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, sequence_id))
    capacities = [
        min(sizes[bisect_left(sizes, count) :], key=costs.get) for count in token_counts
    ]
    per_piece = (
        [values[sequence_id] for sequence_id in sequence_ids]
        for values in (capacities, token_counts)
    )
    return np.array([sequence_ids, positions, *per_piece], np.int64)
