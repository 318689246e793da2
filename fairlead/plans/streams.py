"""Structured Streaming jobs over the source tables.

Each job processes the data added to a Parquet folder since its checkpoint in ``out``, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairlead.config import Settings
from fairlead.plans.defaults import SETTINGS
from fairlead.plans.inputs import resolve_output_folder
from fairlead.sources.readers import load_table, load_tables
from fairlead.streaming.bursts import ActivityBursts
from fairlead.streaming.clicks import ClickAlerts, UnconvertedClicks
from fairlead.streaming.counters import DailyEngagement, FairArrivals, WeeklyChats
from fairlead.streaming.live_leads import LiveLeads


def stream_live_leads(
    spark: SparkSession,
    source: str,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Incrementally update the lead table and KPIs as activity arrives.

    Once all rows are processed, the table matches a batch run with the same ``settings.as_of``.
    """
    static_tables = load_tables(spark, source, ["members", "dim_level", "dim_domain"])
    return LiveLeads(
        spark, resolve_output_folder(spark, out), static_tables, settings
    ).catch_up(source)


def stream_weekly_chats(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Maintain weekly assistant session counts from a stream with duplicates and status updates.

    Each session is counted once, and is considered ended if any of its rows marks it as ended.
    """
    return WeeklyChats(spark, resolve_output_folder(spark, out)).catch_up(source)


def stream_daily_engagement(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Maintain daily send, open, click and unsubscribe counts per service, deduplicated by message.

    An updated row adds its open or click without adding a send. Rows missing an id or timestamp are
    quarantined.
    """
    return DailyEngagement(spark, resolve_output_folder(spark, out)).catch_up(source)


def stream_fair_arrivals(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Maintain arrival counts per fair over a one-hour window that slides every 15 minutes.

    Returns one row per fair and non-empty window. Duplicate scans are counted once.
    """
    return FairArrivals(spark, resolve_output_folder(spark, out)).catch_up(source)


def stream_click_alerts(
    spark: SparkSession,
    source: str,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Alert sales when a contactable member clicks, at most once per member per day.

    An alert contains the member, day and region, but no contact data.
    """
    members = load_table(spark, source, "members")
    return ClickAlerts(
        spark, resolve_output_folder(spark, out), members, settings
    ).catch_up(source)


def stream_unconverted_clicks(
    spark: SparkSession,
    source: str,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Maintain a follow-up list of clicks that did not convert to a registration within 48 hours.

    A late-arriving registration removes its matching clicks from the list.
    """
    return UnconvertedClicks(
        spark, resolve_output_folder(spark, out), settings.as_of
    ).catch_up(source)


def stream_activity_bursts(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Sessionise each member's activity into bursts, using a three-day inactivity gap.

    Returns one row per burst, with its start, end, actions and registrations. A late-arriving event
    can merge two bursts.
    """
    return ActivityBursts(spark, resolve_output_folder(spark, out)).catch_up(source)
