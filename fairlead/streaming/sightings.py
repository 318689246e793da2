"""Streaming deduplication: distinguish first occurrences from redelivered rows.

``dropDuplicates`` would shuffle every duplicate of a row to the same task. These functions use
aggregations, which combine duplicates before the shuffle. They require the ``update`` output mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when


def flag_first_seen_facts(
    df: DataFrame, key_columns: Sequence[str], facts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key in the batch, with each fact true only in the batch it first occurs in.

    The state stores when each fact was first and last seen. In a stream, ``current_timestamp`` is
    the batch timestamp, which is recorded in the checkpoint, so replays are deterministic.
    """
    batch_time = current_timestamp()

    def get_timestamp_if_single_batch(condition: Column) -> Column:
        seen_at = when(condition, col("_batch_time"))
        return when(F.min(seen_at) == F.max(seen_at), F.min(seen_at))

    return (
        df.withColumn("_batch_time", batch_time)
        .groupBy(*key_columns)
        .agg(
            *(
                get_timestamp_if_single_batch(condition).alias(name)
                for name, condition in facts.items()
            )
        )
        .withColumns({name: col(name).eqNullSafe(batch_time) for name in facts})
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once."""
    return (
        flag_first_seen_facts(df, df.columns, {"_new": lit(True)})
        .filter("_new")
        .drop("_new")
    )
