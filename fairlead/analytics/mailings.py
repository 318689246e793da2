"""Mailing performance and contact pressure metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    zeroifnull,
)

from fairlead.functions.text import parse_flag
from fairlead.functions.times import to_interval
from fairlead.operators.frames import union_all
from fairlead.operators.skew import (
    HotKeys,
    find_hot_member_keys,
    with_preceding_aggregates,
    lookup_join,
)
from fairlead.reports.activity import typed_campaigns
from fairlead.session import partitions_for_row_count
from fairlead.sources.filters import (
    filter_by_season,
    filter_valid_member_keys,
    with_member_key,
)
from fairlead.sources.schemas import MESSAGE_ENGAGEMENT_COLUMNS
from fairlead.storage.folders import checkpoint

PRESSURE_WINDOW = timedelta(days=7)


def compute_journey_performance(
    messages: DataFrame, campaigns: DataFrame, season: str
) -> DataFrame:
    """Compute the season's reach and engagement per journey, alongside campaign system metrics."""
    season_messages = filter_by_season(messages, season)
    engagement = (
        season_messages.filter("message_id IS NOT NULL")
        .groupBy("journey_id", "message_id")
        .agg(
            *(
                bool_or(parse_flag(name)).alias(name)
                for name in MESSAGE_ENGAGEMENT_COLUMNS
            )
        )
        .groupBy("journey_id")
        .agg(
            count("*").alias("sent"),
            *(count_if(c).alias(c) for c in MESSAGE_ENGAGEMENT_COLUMNS),
        )
    )
    reach = (
        with_member_key(season_messages)
        .groupBy("journey_id")
        .agg(count_distinct("member_id").alias("recipients"))
    )
    reported = typed_campaigns(campaigns, season).select(
        "journey_id", "sends", "unique_clicks"
    )
    count_cols = ("sent", *MESSAGE_ENGAGEMENT_COLUMNS, "recipients")
    return (
        union_all([engagement, reach, reported])
        .filter("journey_id IS NOT NULL")
        .groupBy("journey_id")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            F.sum("sends").alias("reported_sends"),
            F.sum("unique_clicks").alias("reported_clicks"),
        )
    )


def contact_pressure(
    messages: DataFrame, window: timedelta = PRESSURE_WINDOW
) -> DataFrame:
    """Compute each member's total sends, peak rolling send count and when it was first reached.

    The rolling count is the cumulative send count minus expired sends. This avoids a sliding
    window frame, which would recount the whole window for every send.
    """
    sends = filter_valid_member_keys(
        messages.select("member_id", "message_id", "sent_at").dropna()
    )
    num_partitions = partitions_for_row_count(messages.sparkSession, messages.count())
    hot_keys = find_hot_member_keys(messages)
    if hot_keys is None:
        return _compute_unskewed_peaks(sends, window, num_partitions)
    hot_ids = hot_keys.toDF("member_id")
    unskewed, skewed = (
        sends.join(hot_ids, "member_id", how) for how in ("left_anti", "left_semi")
    )
    return _compute_unskewed_peaks(unskewed, window, num_partitions).unionByName(
        _compute_skewed_peaks(skewed, window, hot_keys)
    )


def _compute_unskewed_peaks(
    sends: DataFrame, window: timedelta, num_partitions: int
) -> DataFrame:
    """Compute peak send counts with one shuffle and sort, for members whose rows fit in one task.

    Duplicate sends share a dense rank, so tasks need no hash table to deduplicate them.
    Among sends with the same timestamp, the last row holds the full rolling count.
    """
    window_spec = "PARTITION BY member_id ORDER BY sent_at"
    interval = f"INTERVAL '{window.total_seconds():.6f}' SECOND"
    expired_spec = (
        f"{window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {interval} PRECEDING"
    )
    return (
        sends.repartition(num_partitions, "member_id")
        .withColumn(
            "number", expr(f"bigint(dense_rank() OVER ({window_spec}, message_id))")
        )
        .withColumn(
            "load", expr(f"number - coalesce(max(number) OVER ({expired_spec}), 0)")
        )
        .groupBy("member_id")
        .agg(
            expr("max(number) AS sends"),
            expr("max(load) AS peak_sends"),
            expr("min(struct(-load, sent_at)).sent_at AS peak_at"),
        )
    )


def _compute_skewed_peaks(
    sends: DataFrame, window: timedelta, busy: HotKeys
) -> DataFrame:
    """Compute peak send counts for hot member keys, splitting each timeline across tasks.

    Each send increments the rolling count at send time and decrements it one window later.
    """
    counts = (
        sends.distinct().groupBy("member_id", "sent_at").agg(count("*").alias("sent"))
    )
    deltas = counts.withColumn(
        "expires_at", col("sent_at") + to_interval(window)
    ).selectExpr(
        "member_id",
        "stack(2, sent_at, sent, expires_at, -sent) AS (changed_at, change)",
    )
    # Negative deltas sort first on timestamp ties, so a send exactly one window old has expired.
    order_by = ["changed_at", "change"]
    return (
        with_preceding_aggregates(
            deltas, "member_id", order_by, busy, sums={"load_before": col("change")}
        )
        .filter("change > 0")
        .groupBy("member_id")
        .agg(
            expr("sum(change) AS sends"),
            expr("max(load_before + change) AS peak_sends"),
            expr(
                "min(struct(-load_before - change, changed_at)).changed_at AS peak_at"
            ),
        )
    )


def get_first_unsubscribes(messages: DataFrame) -> DataFrame:
    """Return the count and earliest send time of unsubscribe rows for each unsubscribed member."""
    return (
        filter_valid_member_keys(messages.filter(parse_flag("unsubscribed")))
        .groupBy("member_id")
        .agg(
            count("*").alias("unsubscribes"), F.min("sent_at").alias("unsubscribed_at")
        )
    )


def find_unsubscribed_leads(leads: DataFrame, messages: DataFrame) -> DataFrame:
    """Return unsubscribed leads with their first unsubscribe time and count of later messages."""
    unsubscribes = get_first_unsubscribes(messages).drop("unsubscribes")
    opted_out = checkpoint(
        leads.select("member_id", "lead_class").join(unsubscribes, "member_id")
    )
    sends = filter_valid_member_keys(
        messages.select("member_id", "message_id", "sent_at")
    )
    later_message_id = expr("IF(sent_at > unsubscribed_at, message_id, NULL)")
    return (
        lookup_join(sends, opted_out, ["member_id"])
        .groupBy(*opted_out.columns)
        .agg(count_distinct(later_message_id).alias("later_messages"))
    )
