"""Row filters applied to the source tables before profiles are built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairlead.functions.text import clean_key, has_key
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import DIMENSIONS


def with_member_key(df: DataFrame) -> DataFrame:
    """Normalize the raw ``member_id`` to a join key, or null if there is no valid key."""
    return df.withColumn("member_id", clean_key("member_id"))


def filter_valid_member_keys(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid member key and normalize ``member_id``."""
    return with_member_key(df.filter(has_key("member_id")))


def filter_by_season(df: DataFrame, season: str) -> DataFrame:
    """Filter on an exact season match. The predicate is pushed down and prunes partitions."""
    return df.filter(col("season") == season)


def apply_source_filters(tables: Tables, season: str) -> dict[str, DataFrame]:
    """Filter the nine source tables to the rows used to build profiles, leaving values unchanged."""
    has_member_key = has_key("member_id")
    return {
        "registrations": tables["registrations"].filter(has_member_key),
        "members": tables["members"],
        "messages": filter_by_season(tables["messages"], season).filter(has_member_key),
        "chats": tables["chats"].filter(has_member_key),
        "campaigns": filter_by_season(tables["campaigns"], season),
        **{name: tables[name].distinct() for name in DIMENSIONS},
    }
