"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def stack(frames: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, storing each one's name in a leading ``label_column``."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in frames.items()
    )


def select_available(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that are missing."""
    available = set(rows.columns)
    return rows.select(*(name for name in columns if name in available))


def limit_per_task(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows of each partition without scanning the rest.

    Spark plans ``limit`` as a LocalLimit followed by a GlobalLimit, but has no API for a
    LocalLimit alone.
    """
    spark = rows.sparkSession
    local_limit = rows.limit(max_rows)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def row_hash(rows: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, including null flags because Spark's hash skips nulls."""
    quoted_names = [f"`{name}`" for name in rows.columns]
    return expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in quoted_names)})"
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Unlike a checkpoint, this leaves no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which inlines it in the plan and avoids Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def count_with_zero_fill(
    rows: DataFrame, groups_df: DataFrame, alias: str
) -> DataFrame:
    """Count rows by the columns of ``groups_df``, returning 0 for its groups that have no rows."""
    keys = groups_df.columns
    flagged_df = rows.select(*keys, lit(1).alias("_counted"))
    return (
        union_all([flagged_df, groups_df])
        .groupBy(*keys)
        .agg(count("_counted").alias(alias))
    )
