"""Jobs that load, validate and sample source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairlead.config import Settings
from fairlead.operators.frames import select_available, stack, union_all
from fairlead.plans.defaults import SETTINGS
from fairlead.plans.inputs import SourceLike, resolve_output_folder
from fairlead.reports import quality
from fairlead.sources import registration_files, sampling, snapshot
from fairlead.sources.csv_files import write_csv_folder
from fairlead.sources.filters import apply_source_filters
from fairlead.sources.readers import CsvFolder, in_catalog, load_table, load_tables
from fairlead.sources.schemas import ALL_ON_DEMAND_COLUMNS, KEYED_TABLES
from fairlead.storage.folders import child


def warehouse_load(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Load the nine tables by name from the catalog, and count rows before and after filtering.

    Returns one row per table, with counts of rows read, rows kept and distinct keys. Non-catalog
    sources are registered as temporary views first.
    """
    with in_catalog(spark, source) as catalog:
        tables = load_tables(spark, catalog, needs=ALL_ON_DEMAND_COLUMNS)
        return quality.summarize_load(
            tables, apply_source_filters(tables, settings.season)
        )


def csv_folder_load(
    spark: SparkSession, source: SourceLike, out: str | None = None
) -> DataFrame:
    """Export the nine tables to CSV, read them back, and profile each text column.

    Row, null, distinct value and character counts show whether the round trip preserved the text.
    Values such as NA and nan are treated as missing.
    """
    tables = load_tables(spark, source, needs=ALL_ON_DEMAND_COLUMNS)
    folder = child(resolve_output_folder(spark, out), "csv_export")
    write_csv_folder(tables, folder)
    return quality.profile_text_columns(load_tables(spark, CsvFolder(folder)))


def registration_csv_ingest(
    spark: SparkSession, source: SourceLike, out: str | None = None
) -> DataFrame:
    """Ingest raw registration files into one typed table, and return each record's outcome.

    Column order may vary between files. Files with invalid headers and records with malformed
    quoting or the wrong field count are quarantined with a reason. Ingesting the same files again
    is a no-op.
    """
    ingestor = registration_files.RegistrationIngestor(
        spark, resolve_output_folder(spark, out)
    )
    ingestor.ingest(load_table(spark, source, "registration_csv"))
    records = union_all(
        [ingestor.loaded().withColumn("outcome", lit("loaded")), ingestor.rejected()]
    )
    return records.select(
        *registration_files.RECORD_KEY, "outcome", *registration_files.COLUMNS
    )


def extract_snapshot(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    cap: int = snapshot.DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Write a small, reproducible CSV snapshot that other jobs can load, and return its row counts.

    Intended for use without warehouse access. Large tables are sampled by ID hash and then capped.
    Values are not masked, including contact data.
    """
    folder = child(resolve_output_folder(spark, out), "snapshot")
    return snapshot.write_snapshot(spark, source, folder, settings.season, cap)


def sample_fraction(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the rows in the seeded trial sample of the four large tables.

    Samples 5% of registrations, 10% each of members and messages, and 1% of campaigns. The sample
    is deterministic, regardless of source format and row order.
    """
    tables = load_tables(spark, source, list(sampling.TRIAL_FRACTIONS))
    samples = {}
    for name, df in sampling.sample_rows(tables).items():
        keyed_df = df.withColumn("row_id", col(df.columns[0]).cast("string"))
        samples[name] = select_available(keyed_df, ["row_id", "member_id", "season"])
    return stack(samples, "table_name").withColumnRenamed("member_id", "raw_member_id")


def member_hash_sample(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a deterministic 30% sample of members, with their row counts in each table.

    All rows of a sampled member are included, so profiles built from the sample are exact.
    """
    tables = load_tables(spark, source, KEYED_TABLES)
    return sampling.rows_per_member(sampling.sample_members(tables))


def clean_member_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Map each raw member ID variant to its normalised join key, including IDs with no valid key.

    Returns one row per table and raw ID, with its row count. Useful for debugging join mismatches.
    """
    return quality.count_key_variants(load_tables(spark, source, KEYED_TABLES))


def source_quality_audit(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Count duplicates, missing and orphaned keys, invalid timestamps and late-arriving rows.

    Returns one row per keyed table, for review before scoring. A key is orphaned if it matches no
    account, and a row is late if it was loaded more than 48 hours after its last change.
    """
    tables = load_tables(spark, source, KEYED_TABLES, needs=["arrived_at", "loaded_at"])
    return quality.audit_sources(tables, settings.as_of)
