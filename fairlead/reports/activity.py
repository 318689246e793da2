"""Reports on raw registrations, campaigns and chats, including rows with no matching member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, floor

from fairlead.functions.numbers import parse_number, percent
from fairlead.functions.text import first_entry, parse_flag, strip
from fairlead.functions.times import parse_time, week_label, week_start
from fairlead.operators.ranking import top_k
from fairlead.sources.filters import filter_by_season

CAMPAIGN_COUNTS = ("sends", "unique_clicks", "total_clicks", "unsubscribes")


def noshow_by_level(registrations: DataFrame, k: int = 8) -> DataFrame:
    """Compute no-show rates for the ``k`` most common study levels, over all registration rows."""
    raw_level_counts = registrations.groupBy(
        first_entry("level").alias("spelling")
    ).agg(
        count("*").alias("total"), count_if(~parse_flag("showed_up")).alias("no_shows")
    )
    level_stats = (
        raw_level_counts.groupBy(strip("spelling").alias("level"))
        .agg(F.sum("total").alias("total"), F.sum("no_shows").alias("no_shows"))
        .filter("level NOT IN ('', 'nan')")
        .withColumn("no_show_rate", percent("no_shows", "total"))
    )
    return top_k(level_stats, k, [desc("total"), "level"])


def typed_campaigns(campaigns: DataFrame, season: str) -> DataFrame:
    """Parse the send time, week and counts of the season's campaigns. Invalid counts become 0."""
    return (
        filter_by_season(campaigns, season)
        .withColumn("sent_at", parse_time("sent_on"))
        .select(
            "journey_id",
            "service",
            "sent_on",
            "sent_at",
            week_label("sent_at").alias("week"),
            *(parse_number(name).alias(name) for name in CAMPAIGN_COUNTS),
        )
    )


def campaign_click_rate(campaigns: DataFrame, season: str, k: int = 6) -> DataFrame:
    """Compute unique clicks per 100 sends for the season's top ``k`` services by send volume."""
    service_totals = (
        typed_campaigns(campaigns, season)
        .filter("service IS NOT NULL")
        .groupBy("service")
        .agg(F.sum("sends").alias("sends"), F.sum("unique_clicks").alias("clicks"))
        .filter("sends > 0")
    )
    return top_k(service_totals, k, [desc("sends"), "service"]).select(
        "position",
        "service",
        floor("sends").alias("sent"),
        percent("clicks", "sends").alias("click_rate"),
    )


def weekly_chats(chats: DataFrame, weeks: int = 16) -> DataFrame:
    """Count started and ended chatbot sessions for the latest weeks with data, oldest first."""
    weekly_counts = (
        chats.filter("created_at IS NOT NULL")
        .groupBy(week_start("created_at").alias("monday"))
        .agg(
            expr("count(chat_id) AS sessions"),
            expr("count_if(status = 'ended') AS ended"),
        )
    )
    latest_weeks = weekly_counts.orderBy(desc("monday")).limit(weeks)
    return top_k(latest_weeks, weeks, ["monday"]).select(
        "position", week_label("monday").alias("week"), "sessions", "ended"
    )
