"""Input loading and output path helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairlead.config import Settings
from fairlead.operators.frames import literal_frame
from fairlead.scoring.leads import classify_leads, rank_leads, scored_profiles
from fairlead.sources.readers import Source, Tables, load_tables
from fairlead.sources.schemas import SCHEMAS, SCORING_TABLES
from fairlead.storage.folders import create_temp_folder

#: A source, or the path of a Parquet folder.
SourceLike = Source | str


def load_scoring_tables(
    spark: SparkSession,
    source: SourceLike,
    unused: Sequence[str] = (),
    needs: Sequence[str] = (),
) -> Tables:
    """Load the input tables for scoring.

    Args:
        unused: Tables that don't affect the job's result. They are replaced with empty DataFrames
            and need not exist in the source.
        needs: Additional on-demand columns the job requires; see ``load_tables``.
    """
    required_names = [name for name in SCORING_TABLES if name not in unused]
    empty_tables = {
        name: literal_frame(spark, [], SCHEMAS[name].ddl) for name in unused
    }
    return load_tables(spark, source, required_names, needs) | empty_tables


def load_scored_profiles(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings,
    unused: Sequence[str] = (),
) -> DataFrame:
    """Load all scored profiles, unranked and lazily evaluated."""
    return scored_profiles(load_scoring_tables(spark, source, unused), settings)


def load_unranked_leads(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings,
    unused: Sequence[str] = (),
) -> DataFrame:
    """Load the eligible profiles without sorting, for jobs that don't need lead classes."""
    return load_scored_profiles(spark, source, settings, unused).filter("eligible")


def load_ranked_leads(
    spark: SparkSession, source: SourceLike, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Load the given columns of the ranked leads, highest ranked first."""
    return rank_leads(load_scored_profiles(spark, source, settings), settings, columns)


def load_classified_leads(
    spark: SparkSession, source: SourceLike, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Load the given lead columns, unordered, for jobs that need lead classes but not ranks."""
    return classify_leads(
        load_scored_profiles(spark, source, settings), settings, columns
    )


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if set, or create a temporary folder kept until the application ends."""
    return str(out) if out else create_temp_folder(spark, "fairlead")
