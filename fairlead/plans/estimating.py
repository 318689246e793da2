"""Jobs that compute approximate results from data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairlead.analytics import sketches
from fairlead.config import Settings
from fairlead.plans.defaults import SETTINGS
from fairlead.plans.inputs import SourceLike, resolve_output_folder, load_unranked_leads
from fairlead.scoring.classes import (
    approximate_class_thresholds,
    with_classes_by_thresholds,
)
from fairlead.sources.readers import load_table, load_tables
from fairlead.sources.schemas import KEYED_TABLES
from fairlead.storage.folders import checkpoint, child, materialize_parquet


def approx_lead_classes(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Classify leads using two approximate, reusable score thresholds instead of a full ranking.

    Tied scores always get the same class, so class sizes only approximate their target shares.
    """
    leads = load_unranked_leads(spark, source, settings)
    scores = checkpoint(leads.select("member_id", "composite_score"))
    return with_classes_by_thresholds(
        scores, *approximate_class_thresholds(scores, settings.scoring)
    )


def approx_journey_reach(
    spark: SparkSession, source: SourceLike, out: str | None = None
) -> DataFrame:
    """Write a member sketch per journey and month, and estimate reach at every aggregation level.

    Distinct counts are not additive, but sketches can be merged. A null journey or month marks the
    total across that dimension.
    """
    sketches_df = sketches.build_reach_sketches(
        load_table(spark, source, "messages", needs=["journey_id"])
    )
    stored_df = materialize_parquet(
        sketches_df, child(resolve_output_folder(spark, out), "reach_sketches")
    )
    return sketches.estimate_journey_reach(stored_df)


def approx_topic_overlap(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Write an audience sketch per topic, and estimate pairwise union and intersection sizes.

    A topic's audience is the members who opened its messages. The sketches allow quoting combined
    audience sizes to partners without rescanning the messages.
    """
    messages = load_table(spark, source, "messages", needs=["topic"])
    sketches_df = sketches.build_audience_sketches(messages, settings.season)
    stored_df = materialize_parquet(
        sketches_df, child(resolve_output_folder(spark, out), "audience_sketches")
    )
    return sketches.estimate_topic_overlap(stored_df)


def approx_hot_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find heavy hitters that indicate shared accounts or placeholder contacts.

    Every member key, email or phone in at least 0.5% of the rows is reported with its estimated
    count.
    """
    tables = load_tables(spark, source, KEYED_TABLES)
    return sketches.find_heavy_hitters(sketches.select_identifier_columns(tables))


def approx_chat_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate monthly quantiles of assistant session length and token usage.

    Returns the median and the 90th and 99th percentiles. Negative and missing values are excluded.
    """
    chats = load_table(spark, source, "chats", needs=["input_tokens", "output_tokens"])
    return sketches.estimate_chat_quantiles(chats)
