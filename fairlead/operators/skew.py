"""Joins and cumulative aggregates that handle data skew.

A shared account can generate a third of all activity. ``busy_keys`` detects such hot keys, and the
operators here distribute their rows across many tasks. The choice of hot keys only affects
partitioning; results are exact and identical for any choice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from fairlead.functions.text import clean_key
from fairlead.functions.times import instant, seconds_between
from fairlead.operators.frames import limit_per_task, row_hash, union_all
from fairlead.session import shuffle_partitions
from fairlead.storage.folders import checkpoint, is_checkpoint

# Minimum row count for a hot key, and the sample fraction used to estimate it.
MIN_BUSY_ROWS = 50_000
PROBE_SHARE = 0.001

# Controls the number of salt buckets per hot key.
SALT_BUCKETS_PER_PARTITION = 16
MAX_SALT_BUCKETS = 4_096

# Tasks and leading rows sampled per input split when counting duplicate rows.
TASKS_PER_SPLIT = 4
PROBE_ROWS_PER_SPLIT = 1_000

# Broadcast thresholds: either compressed file size, or measured row count and data size.
MAX_BROADCAST_FILE_BYTES = 8 * 2**20
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20

#: A single-column DataFrame of hot keys, or None if there are none.
HotKeys = DataFrame | None


def busy_keys(rows: DataFrame, key: Column | str) -> HotKeys:
    """Detect hot keys that could cause straggler tasks, by sampling the key column in one scan."""
    sample_df = rows.sample(PROBE_SHARE, seed=0).select(key).toDF("key").dropna()
    hot_df = (
        sample_df.groupBy("key")
        .count()
        .filter(col("count") >= MIN_BUSY_ROWS * PROBE_SHARE)
    )
    hot_keys = checkpoint(hot_df.select("key"))
    count, can_broadcast = _measure_for_broadcast(hot_keys)
    if not count:
        return None
    return broadcast(hot_keys) if can_broadcast else hot_keys


def find_hot_member_keys(*tables: DataFrame) -> HotKeys:
    """Detect hot member keys in the union of the given raw source tables."""
    return busy_keys(
        union_all(df.select("member_id") for df in tables), clean_key("member_id")
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if a lookup table's file size or statistics are within the threshold.

    Tables of larger or unknown size fall back to a shuffle join. Adaptive query execution can
    convert that to a broadcast join or split skewed partitions once it has measured both sides.
    """
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_FILE_BYTES else rows


def salted_join(
    many: DataFrame,
    one: DataFrame,
    on: Sequence[str],
    busy: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join, salting hot and null keys.

    The salt is a hash of the row's values and source partition ID, which distributes even exact
    duplicates and is stable across task retries. Only the hot-key rows of ``one`` are replicated.

    Args:
        on: Join keys. ``busy`` lists the hot values of the first key.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``right``, a hot-key row of
            ``one`` is also returned unmatched for each unused salt, so aggregate afterwards.
    """
    keeps_null_keys = how in ("left", "left_anti")
    if busy is None and not keeps_null_keys:
        return many.join(one, list(on), how)
    is_hot = col("_is_busy")
    num_buckets = _num_salt_buckets(many)
    bucket = pmod(F.hash(spark_partition_id(), "*"), lit(num_buckets))
    salt = when(is_hot | isnull(on[0]), bucket).otherwise(0)
    salts = sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0))
    many = _flag_hot_keys(many, on[0], busy).withColumn("_salt", salt)
    one = _flag_hot_keys(one, on[0], busy).withColumn("_salt", explode(salts))
    return many.join(one, [*on, "_salt"], how).drop("_salt", "_is_busy")


def lookup_join(
    many: DataFrame, one: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table of unknown size with one row per key.

    The lookup table is materialized once and measured. If it is within the row and byte thresholds,
    it is broadcast to avoid shuffling ``many``. Otherwise ``many`` is sampled for hot keys and the
    join is salted.
    """
    if not one.is_cached and not is_checkpoint(one):
        one = checkpoint(one)
    return plan_lookup_join(many, one, on, how)(many, one)


def plan_lookup_join(
    many: DataFrame, one: DataFrame, on: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a broadcast or salted join function, reusable on tables with these sizes and keys."""
    _, can_broadcast = _measure_for_broadcast(one)
    if can_broadcast:
        return lambda rows, lookup: rows.join(broadcast(lookup), list(on), how)
    return partial(salted_join, on=on, busy=busy_keys(many, on[0]), how=how)


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``, for wide tables with few duplicates.

    A plain aggregation buffers a whole input split per task and gains little from map-side
    combining, so the rows are first repartitioned into several tasks per split. Only rows with
    enough duplicates to fill one of those tasks are aggregated map-side.
    """
    fingerprint = row_hash(rows)
    counts_df = (
        limit_per_task(rows, PROBE_ROWS_PER_SPLIT)
        .groupBy(fingerprint.alias("row"))
        .count()
    )
    hot_rows = counts_df.filter(
        col("count") >= PROBE_ROWS_PER_SPLIT / TASKS_PER_SPLIT
    ).collect()
    is_hot = fingerprint.isin([record.row for record in hot_rows])
    num_splits = rows.rdd.getNumPartitions()
    num_tasks = max(shuffle_partitions(rows.sparkSession), TASKS_PER_SPLIT * num_splits)
    subsets = rows.filter(~is_hot).repartition(num_tasks, *rows.columns), rows.filter(
        is_hot
    )
    row_count = F.count("*").alias("copies")
    return union_all(df.groupBy(*rows.columns).agg(row_count) for df in subsets)


def with_preceding_aggregates(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    busy: HotKeys,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative sums, maxima and minima per key, excluding the current row.

    Hot keys are split into time buckets with roughly equal row counts. Each bucket is a separate
    window partition, seeded from the preceding buckets, which are aggregated to one row each.

    Args:
        order_by: A non-null timestamp column, followed by tie-breakers.
        sums: Maps output columns to expressions to sum; 0 if there are no preceding rows.
        maxima: Maps output columns to expressions to take the maximum of; null if there is no
            preceding value. Use a struct with the timestamp first to get the latest value.
        minima: Same as ``maxima``, but takes the minimum.
    """
    sums, maxima, minima = sums or {}, maxima or {}, minima or {}
    min_max_funcs = dict.fromkeys(maxima, F.max) | dict.fromkeys(minima, F.min)

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{name: coalesce(F.sum(name).over(preceding), lit(0)) for name in sums},
            **{
                name: agg_func(name).over(preceding)
                for name, agg_func in min_max_funcs.items()
            },
        }

    rows = rows.withColumns({**sums, **maxima, **minima})
    if busy is None:
        return rows.withColumns(
            aggregate_preceding(Window.partitionBy(key).orderBy(*order_by))
        )

    is_hot = col("_is_busy")
    rows = _with_time_buckets(
        checkpoint(_flag_hot_keys(rows, key, busy)), order_by[0], is_hot
    )
    agg_funcs = dict.fromkeys(sums, F.sum) | min_max_funcs
    prefix_df = (
        rows.filter(is_hot)
        .groupBy(key, "_period")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(key).orderBy("_period")))
        .select(key, "_period", struct(*agg_funcs).alias("_carried"))
    )
    prefix = col("_carried")
    return (
        rows.withColumns(
            aggregate_preceding(Window.partitionBy(key, "_period").orderBy(*order_by))
        )
        .join(prefix_df, [key, "_period"], "left")
        .withColumns(
            {
                **{name: col(name) + coalesce(prefix[name], lit(0)) for name in sums},
                **{name: greatest(col(name), prefix[name]) for name in maxima},
                **{name: least(col(name), prefix[name]) for name in minima},
            }
        )
        .drop("_period", "_carried", "_is_busy")
    )


def _measure_for_broadcast(rows: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether the DataFrame is within the broadcast thresholds."""
    size_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    count, size_bytes = rows.agg(F.count("*"), size_bytes).first()
    return count, count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES


def _flag_hot_keys(rows: DataFrame, key: str, busy: HotKeys) -> DataFrame:
    """Add ``_is_busy``, which is true for hot keys and false or null otherwise."""
    if busy is None:
        return rows.withColumn("_is_busy", lit(False))
    flags_df = busy.toDF("_busy_key").withColumn("_is_busy", lit(True))
    return rows.join(flags_df, col(key) == col("_busy_key"), "left").drop("_busy_key")


def _num_salt_buckets(rows: DataFrame) -> int:
    """Return the number of buckets per hot key, sized so that hashing distributes them evenly."""
    return min(
        MAX_SALT_BUCKETS,
        SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession),
    )


def _with_time_buckets(rows: DataFrame, time_column: str, is_hot: Column) -> DataFrame:
    """Add ``_period``: the ascending time-quantile bucket for hot-key rows, or 0 otherwise."""
    num_buckets = _num_salt_buckets(rows)
    epoch_seconds = seconds_between(instant(datetime(1970, 1, 1)), time_column).cast(
        "double"
    )
    df = rows.withColumn("_seconds", when(is_hot, epoch_seconds).otherwise(-math.inf))
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    quantiles = df.filter(is_hot).approxQuantile(
        "_seconds", probabilities, 0.5 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_seconds", outputCol="_period")
    return (
        bucketizer.transform(df)
        .withColumn("_period", expr("int(_period)"))
        .drop("_seconds")
    )
