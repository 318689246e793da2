"""Scalable exact row numbering, k-th value selection and top-k ranking."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from fairlead.operators.frames import literal_frame
from fairlead.storage.folders import checkpoint

# Approximate number of values collected to the driver in each pass of kth_smallest.
SELECTION_SAMPLE = 10_000


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number, and ``population``, the group's row count.

    Equivalent to ``row_number`` over a window, without moving a whole group to one task. The rows
    are range-partitioned, sorted and checkpointed, so each partition only needs its row offset.
    Partitioning uses the full sort key, so large runs of tied scores are split too.

    The result is sorted and can be written without sorting again.

    Args:
        order_by: Sort key. Must be unique within each group.
        by: Non-null grouping columns of bounded cardinality, such as week or region.
    """
    sorted_df = checkpoint(
        rows.orderBy(*by, *order_by).withColumns(
            {
                "_partition": spark_partition_id(),
                "_sequence": monotonically_increasing_id(),
            }
        )
    )
    # Groups are contiguous after sorting, so this has at most (partitions + groups) rows.
    runs_df = sorted_df.groupBy("_partition", *by).agg(
        F.min("_sequence").alias("_origin"), F.count("*").alias("population")
    )
    group_sizes: Counter[tuple] = Counter()
    offsets = []
    for partition, *group, first_id, count in sorted(
        runs_df.collect(), key=lambda r: r["_origin"]
    ):
        offsets.append((partition, tuple(group), first_id - group_sizes[tuple(group)]))
        group_sizes[tuple(group)] += count
    offsets_df = literal_frame(
        rows.sparkSession,
        [
            (partition, *group, offset, group_sizes[group])
            for partition, group, offset in offsets
        ],
        runs_df.schema,
    )
    return sorted_df.join(broadcast(offsets_df), ["_partition", *by]).selectExpr(
        *rows.columns, "_sequence - _origin + 1 AS position", "population"
    )


def kth_smallest(df: DataFrame, k: int, count: int) -> object:
    """Return the k-th smallest (1-based) of a column's ``count`` distinct values, without a shuffle.

    Uses Floyd-Rivest selection (1975): a sample gives two pivots that likely bracket the target,
    and exact counts confirm which range contains it. Each pass keeps about 1/25 of the candidates.
    """
    value = col(df.columns[0])
    while count > SELECTION_SAMPLE:
        sample = sorted(df.sample(SELECTION_SAMPLE / count, seed=count).collect())
        expected_index = k * len(sample) // count
        margin = 2 * math.isqrt(len(sample))
        (low,), *_, (high,) = sample[
            max(expected_index - margin, 0) : expected_index + margin
        ]
        n_lt_low, n_le_high = df.agg(
            count_if(value < low), count_if(value <= high)
        ).first()
        if k <= n_lt_low:
            df, count = df.filter(value < low), n_lt_low
        elif k <= n_le_high:
            df = df.filter(value.between(low, high))
            k = k - n_lt_low
            count = n_le_high - n_lt_low
        else:
            df = df.filter(value > high)
            k = k - n_le_high
            count = count - n_le_high
    return sorted(df.collect())[k - 1][0]


def top_k(
    rows: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows in sort order, overall or per group, with a 1-based ``position``.

    Each task keeps at most ``k`` rows per group before the shuffle, so large groups cause no skew.
    """
    if not by:
        rows = rows.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in rows.columns if name not in by]
    return rows.select(*by, position.alias("position"), *other_cols).filter(
        col("position") <= k
    )
