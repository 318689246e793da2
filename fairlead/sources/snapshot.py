"""Write a small, deterministic CSV extract of the warehouse for offline use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fairlead.functions.text import clean_key
from fairlead.operators.frames import literal_frame, row_hash, stack
from fairlead.operators.skew import lookup_join
from fairlead.session import run_concurrently
from fairlead.sources.csv_files import write_csv_folder
from fairlead.sources.readers import CsvFolder, Source, load_tables
from fairlead.sources.sampling import hash_bucket
from fairlead.sources.schemas import ALL_ON_DEMAND_COLUMNS, KEYED_TABLES
from fairlead.storage import folders

DEFAULT_ROW_LIMIT = 10_000

# A member's rows are kept or dropped together, unless they exceed this fraction of the row limit.
MEMBER_SHARE = 0.02

# Per table, the ID column to hash and the percentage of its values to keep.
HASH_SAMPLES = {
    "registrations": ("registration_id", 30),
    "members": ("member_id", 30),
    "messages": ("message_id", 40),
}


def write_snapshot(
    spark: SparkSession,
    source: Source | str,
    folder: str,
    season: str,
    cap: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Write a sampled, row-limited extract of the nine tables that ``CsvFolder`` can load.

    Returns:
        Per-table counts of rows read, candidate rows, and rows read back from the snapshot.
    """
    if isinstance(source, CsvFolder):
        if folders.qualify_path(spark, source.folder) == folders.qualify_path(
            spark, folder
        ):
            raise ValueError(f"a snapshot in {folder} would replace its own source")
    tables = load_tables(spark, source, needs=ALL_ON_DEMAND_COLUMNS)
    extracts = run_concurrently(
        spark, lambda name: _extract_table(name, tables[name], season, cap), tables
    )
    write_csv_folder({name: df for name, df, _, _ in extracts}, folder)

    counts_df = literal_frame(
        spark,
        [
            (name, total_count, candidate_count)
            for name, _, total_count, candidate_count in extracts
        ],
        "table_name string, rows_read bigint, candidates bigint",
    )
    written_counts = {
        name: df.agg(count("*").alias("rows_written"))
        for name, df in load_tables(spark, CsvFolder(folder)).items()
    }
    return counts_df.join(stack(written_counts, "table_name"), "table_name")


def _extract_table(
    name: str, df: DataFrame, season: str, cap: int
) -> tuple[str, DataFrame, int, int]:
    """Return the table name, the rows to write, the total row count and the candidate count."""
    is_candidate = _is_candidate(name, season)
    ranked_df = _with_priority(df, cap) if name in KEYED_TABLES else df
    bit_length = length(F.bin("_priority")) if name in KEYED_TABLES else lit(1)
    # Histogram of candidates by priority bit length; collects at most 64 rows.
    counts = dict(ranked_df.groupBy(when(is_candidate, bit_length)).count().collect())
    total_count = sum(counts.values())
    candidate_count = total_count - counts.pop(None, 0)
    extract_df = df.filter(is_candidate)
    if name in KEYED_TABLES and candidate_count > cap:
        # Without this prefilter, every task would send its top ``cap`` rows to the final sort task.
        max_bits = min(
            cutoff
            for cutoff in counts
            if sum(n for bits, n in counts.items() if bits <= cutoff) >= cap
        )
        prefiltered_df = ranked_df.filter((bit_length <= max_bits) & is_candidate)
        extract_df = (
            prefiltered_df.orderBy("_priority", *df.columns)
            .limit(cap)
            .drop("_priority")
        )
    return name, extract_df, total_count, candidate_count


def _is_candidate(name: str, season: str) -> Column:
    predicate = lit(True)
    if name in ("messages", "campaigns"):
        predicate = col("season") == season
    if name == "registrations":
        predicate = isnotnull("member_id")
    if name in HASH_SAMPLES:
        column, percent = HASH_SAMPLES[name]
        predicate &= hash_bucket(column) < percent
    return predicate


def _with_priority(df: DataFrame, cap: int) -> DataFrame:
    """Add ``_priority`` (lowest first) by hashing the member key, so sampled tables still join.

    Rows with a hot or null member key are prioritized individually by row hash instead.
    """
    keyed_df = df.withColumn("_owner", clean_key("member_id"))
    key_counts_df = keyed_df.dropna(subset="_owner").groupBy("_owner").count()
    hot_keys_df = key_counts_df.filter(col("count") > cap * MEMBER_SHARE)
    joined_df = lookup_join(keyed_df, hot_keys_df, ["_owner"], "left")
    use_member_hash = isnotnull("_owner") & isnull("count")
    priority_hash = when(use_member_hash, xxhash64("_owner")).otherwise(row_hash(df))
    return joined_df.select(
        *df.columns, shiftrightunsigned(priority_hash, 1).alias("_priority")
    )
