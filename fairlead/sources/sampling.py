"""Sample the source tables for trial runs. Sampling is opt-in for every job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    conv,
    count_if,
    expr,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from fairlead.functions.text import clean_key
from fairlead.operators.frames import row_hash, select_available, stack
from fairlead.operators.skew import lookup_join
from fairlead.sources.filters import filter_valid_member_keys
from fairlead.sources.readers import (
    Source,
    Tables,
    conform_to_schema,
    find_schema_errors,
)
from fairlead.sources.schemas import KEYED_TABLES
from fairlead.storage.folders import checkpoint

SEED = 42

# Sampling fraction for each large table in a quick trial run.
TRIAL_FRACTIONS = {
    "registrations": 0.05,
    "members": 0.10,
    "messages": 0.10,
    "campaigns": 0.01,
}


def key_hash(key: Column | str, seed: int = SEED) -> Column:
    """Return the first 32 bits of the MD5 of ``<seed>:<key>``, which any engine can reproduce."""
    digest = md5(concat(lit(f"{seed}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: Column | str, seed: int = SEED) -> Column:
    """Map a key to a deterministic bucket from 0 to 99. Null keys map to null."""
    return key_hash(key, seed) % 100


def sample_rows(
    tables: Tables, fractions: Mapping[str, float] = TRIAL_FRACTIONS, seed: int = SEED
) -> dict[str, DataFrame]:
    """Sample rows independently at each table's fraction. Unlisted tables are left unchanged.

    Few sampled registrations will match a sampled member; use ``sample_members`` to preserve joins.
    """
    return {
        name: (
            _sample_by_row_hash(df, fractions[name], seed) if name in fractions else df
        )
        for name, df in tables.items()
    }


def sample_members(
    tables: Tables, percent: int = 30, seed: int = SEED
) -> dict[str, DataFrame]:
    """Keep all rows for a deterministic sample of members. Only ``KEYED_TABLES`` are filtered."""
    is_sampled = hash_bucket(clean_key("member_id"), seed) < percent
    return {
        name: df.filter(is_sampled) if name in KEYED_TABLES else df
        for name, df in tables.items()
    }


@dataclass(frozen=True)
class SampledSource(Source):
    """Wraps a source with ``sample_rows`` or ``sample_members`` so any job can run on a sample."""

    source: Source
    sampler: Callable[[Tables], Tables]

    def open(self, spark: SparkSession, table: str) -> list[DataFrame]:
        parts = self.source.open(spark, table)
        if find_schema_errors(table, parts):
            return parts
        sampled_parts = (
            self.sampler({table: conform_to_schema(part, table)})[table]
            for part in parts
        )
        return [
            select_available(df, part.columns) for df, part in zip(sampled_parts, parts)
        ]


def rows_per_member(tables: Tables) -> DataFrame:
    """Count the rows per member in each of the four keyed tables."""
    keys_df = stack(
        {
            name: filter_valid_member_keys(tables[name].select("member_id"))
            for name in KEYED_TABLES
        },
        "table",
    )
    return keys_df.groupBy("member_id").agg(
        *(
            count_if(col("table") == name).alias(f"{name.removesuffix('s')}_rows")
            for name in KEYED_TABLES
        )
    )


def _sample_by_row_hash(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample by row hash, so the result is independent of file format, order and partitioning.

    Duplicate rows share a hash and would be kept or dropped together. Instead, ``n * fraction`` of
    n duplicates are kept, with stochastic rounding. Only hashes are shuffled to find duplicates.
    """
    hashed_df = df.withColumn("_row", row_hash(df))
    uniform_value = shiftrightunsigned(xxhash64(lit(seed), "_row"), 11) / 2**53
    duplicates_df = checkpoint(hashed_df.groupBy("_row").count().filter("count > 1"))
    unique_sample_df = lookup_join(
        hashed_df.filter(uniform_value < fraction), duplicates_df, ["_row"], "left_anti"
    )
    sample_sizes_df = duplicates_df.select(
        "_row", ceil(col("count") * fraction - uniform_value).alias("_draws")
    )
    # Explode in two steps to keep the arrays small, even for heavily duplicated rows.
    duplicate_sample_df = (
        lookup_join(hashed_df, sample_sizes_df.filter("_draws > 0"), ["_row"])
        .distinct()
        .withColumn("_from", expr("explode(sequence(1, _draws, 10000))"))
        .withColumn(
            "_copy", expr("explode(sequence(_from, least(_from + 9999, _draws)))")
        )
    )
    return unique_sample_df.select(*df.columns).union(
        duplicate_sample_df.select(*df.columns)
    )
