"""Salted aggregations and joins for skewed data, where one key may hold a third of all rows.

Every key is salted, with as many salt values as the session has shuffle partitions. Only one
summary row per key and salt is shuffled by key alone, so hot keys need not be detected up front.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from fairlead.session import shuffle_partitions

#: An aggregate function that can merge its own partial results, such as ``F.sum``, and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, AggregateSpec],
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    Args:
        df: Input rows. Read twice, so preferably checkpointed. Rows with a null key are dropped.
        salt_by: Column hashed to derive the salt. It should vary within a group.
        having: SQL predicate on the aggregates.
    """
    salted_df = _with_salt(df, salt_by)
    key_window = Window.partitionBy(key)
    totals_df = (
        salted_df.groupBy(key, "lane")
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(key_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
        .filter(having)
    )
    return salted_df.join(totals_df, [key, "lane"]).drop("lane")


def salted_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a table with one row per key, salting as in ``with_group_totals``."""
    salted_left_df = _with_salt(left_df, salt_by)
    salted_right_df = salted_left_df.select(key, "lane").distinct().join(right_df, key)
    return salted_left_df.join(salted_right_df, [key, "lane"], "left").drop("lane")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = shuffle_partitions(df.sparkSession)
    return df.withColumn("lane", pmod(xxhash64(salt_by), lit(num_salts)))
