"""Approximate aggregations that use mergeable sketches to avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from fairlead.functions.text import clean_key, parse_flag, normalize_text
from fairlead.functions.times import month_start, seconds_between
from fairlead.operators.frames import stack
from fairlead.operators.ranking import with_row_number
from fairlead.sources.filters import filter_by_season, filter_valid_member_keys
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import ACTIVITY_TABLES

# Log2 of the sketch sizes. Both give a standard error below 1%.
REACH_SKETCH_BITS = 14
AUDIENCE_SKETCH_BITS = 14

# With this many counters, a frequent value's count is off by less than 0.05% of the rows.
FREQUENCY_COUNTERS = 8_192
FREQUENCY_ERROR = 0.0005
HEAVY_HITTER_THRESHOLD = 0.005

QUANTILE_ACCURACY = 1_000

# Each scan task emits one sketch per group. These merge in salt buckets before the final merge.
MERGE_SALT_BUCKETS = 256


def build_reach_sketches(messages: DataFrame) -> DataFrame:
    """Count message rows and build an HLL sketch of member IDs per journey and month."""
    return (
        filter_valid_member_keys(messages.dropna(subset=["journey_id", "sent_at"]))
        .groupBy("journey_id", month_start("sent_at").alias("sent_month"))
        .agg(
            count("*").alias("message_rows"),
            hll_sketch_agg("member_id", REACH_SKETCH_BITS).alias("members"),
        )
    )


def estimate_journey_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members reached over a journey and month cube. Null keys mark totals."""
    return (
        sketches.cube("journey_id", "sent_month")
        .agg(
            F.sum("message_rows").alias("message_rows"),
            hll_sketch_estimate(hll_union_agg("members")).alias("reach"),
        )
        .filter("message_rows > 0")
    )


def build_audience_sketches(messages: DataFrame, season: str) -> DataFrame:
    """Build a theta sketch per topic of the members who opened its messages in the season."""
    opened = filter_by_season(messages, season).filter(
        isnotnull("topic") & parse_flag("opened")
    )
    return (
        filter_valid_member_keys(opened)
        .withColumn("lane", _merge_salt())
        .groupBy("topic", "lane")
        .agg(theta_sketch_agg("member_id", AUDIENCE_SKETCH_BITS).alias("audience"))
        .groupBy("topic")
        .agg(theta_union_agg("audience", AUDIENCE_SKETCH_BITS).alias("audience"))
    )


def estimate_topic_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of topics."""
    topics = with_row_number(sketches, ["topic"])
    left = topics.filter("position < population").selectExpr(
        "topic AS topic_a",
        "audience AS a",
        "explode(sequence(position + 1, population)) AS partner",
    )
    right = topics.selectExpr(
        "topic AS topic_b", "audience AS b", "position AS partner"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", AUDIENCE_SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return left.join(right, "partner").select(
        "topic_a",
        "topic_b",
        union_size.alias("either_members"),
        least(intersection_size, union_size).alias("both_members"),
    )


def select_identifier_columns(tables: Tables) -> dict[str, DataFrame]:
    """Select the columns that should have no heavy hitters: member keys, emails and phones."""
    return {
        **{
            f"{t}.member_id": tables[t].select(clean_key("member_id"))
            for t in ACTIVITY_TABLES
        },
        **{
            f"members.{c}": tables["members"].select(normalize_text(c))
            for c in ("email", "phone")
        },
    }


def find_heavy_hitters(
    sources: Mapping[str, DataFrame], min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find values with at least ``min_share`` of a one-column source; may include some just below."""
    if min_share <= FREQUENCY_ERROR:
        raise ValueError(
            f"shares up to {FREQUENCY_ERROR} are within the error of the sketch"
        )
    lower_bound = min_share - FREQUENCY_ERROR
    values = stack(
        {name: df.toDF("value").dropna() for name, df in sources.items()}, "source"
    )
    sketches = (
        values.withColumn("lane", _merge_salt())
        .groupBy("source", "lane")
        .agg(
            expr("count(*) AS source_rows"),
            expr(f"approx_top_k_accumulate(value, {FREQUENCY_COUNTERS}) AS sketch"),
        )
        .groupBy("source")
        .agg(
            expr("sum(source_rows) AS source_rows"),
            expr(f"approx_top_k_combine(sketch, {FREQUENCY_COUNTERS}) AS sketch"),
        )
    )
    max_items = min(FREQUENCY_COUNTERS, int(2 / lower_bound))
    return (
        sketches.selectExpr("*", f"inline(approx_top_k_estimate(sketch, {max_items}))")
        .filter(col("count") >= col("source_rows") * lower_bound)
        .selectExpr("source", "item AS value", "count AS estimated_rows", "source_rows")
    )


def estimate_chat_quantiles(chats: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of chat session duration and token usage."""
    measures = chats.filter("created_at IS NOT NULL").select(
        month_start("created_at").alias("chat_month"),
        seconds_between("created_at", "last_message_at")
        .cast("double")
        .alias("seconds"),
        expr("double(input_tokens) + output_tokens AS tokens"),
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("chat_month", None, "measure", "value")
        .filter("value >= 0")
        .groupBy("chat_month", "measure")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def _merge_salt() -> Column:
    return spark_partition_id() % MERGE_SALT_BUCKETS
