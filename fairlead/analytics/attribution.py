"""Last-click and Markov chain attribution of fair registrations to mailings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from fairlead.functions.text import parse_flag
from fairlead.functions.times import to_interval
from fairlead.operators.frames import union_all
from fairlead.operators.skew import find_hot_member_keys, with_preceding_aggregates
from fairlead.sources.filters import filter_valid_member_keys
from fairlead.storage.folders import checkpoint, columnar_checkpoint

ATTRIBUTION_WINDOW = timedelta(days=7)

# Iterate until the remaining probability mass is below double-precision rounding error.
_CONVERGENCE_TOLERANCE = 1e-16


def attribute_last_click(
    registrations: DataFrame,
    messages: DataFrame,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Attribute each registration to the member's latest click within the lookback window.

    Clicks and registrations are unioned into one timeline per member and the latest click is
    forward-filled, which avoids joining each registration to every candidate click.
    """
    clicks = messages.filter(parse_flag("clicked")).selectExpr(
        "member_id", "sent_at AS time", "journey_id", "true AS clicked"
    )
    signups = registrations.selectExpr(
        "member_id", "registered_at AS time", "true AS registered"
    )
    events = filter_valid_member_keys(
        union_all([clicks, signups]).filter("time IS NOT NULL")
    )
    events_by_time = events.groupBy("member_id", "time").agg(
        expr("bool_or(registered) AS registered"),
        expr(
            "IF(bool_or(clicked), struct(time, min(journey_id) AS journey_id), NULL) AS click"
        ),
    )
    timeline = with_preceding_aggregates(
        events_by_time,
        "member_id",
        ["time"],
        find_hot_member_keys(registrations, messages),
        maxima={"earlier_click": col("click")},
    )
    last_click = coalesce("click", "earlier_click")
    attributed_click = when(
        col("time") - last_click["time"] <= to_interval(window), last_click
    )
    return timeline.filter("registered").select(
        "member_id",
        col("time").alias("registered_at"),
        attributed_click["time"].alias("click_sent_at"),
        attributed_click["journey_id"].alias("journey_id"),
    )


def compute_topic_removal_effects(
    registrations: DataFrame, messages: DataFrame
) -> DataFrame:
    """Compute each mailing topic's removal effect on the probability of a first registration.

    The topics clicked by all members form a Markov chain that ends in conversion or drop-off.
    Removing a topic loses the paths that reach it and would have converted from there, so all
    removal effects can be derived from one matrix of expected visits between states.
    """
    visits = _compute_expected_visits(
        _build_markov_chain(
            checkpoint(count_topic_transitions(registrations, messages))
        )
    )
    conversions = visits.filter("origin = 'start' AND target = 'won'")
    base_probability = lit(conversions.agg(F.sum("visits")).first()[0] or 0.0)
    lost_probability = expr("from_start / from_itself * zeroifnull(to_won)")
    return (
        visits.groupBy(expr("IF(origin = 'start', target, origin) AS state"))
        .agg(
            expr("sum(visits) FILTER (WHERE origin = 'start') AS from_start"),
            expr("sum(visits) FILTER (WHERE origin = target) AS from_itself"),
            expr("sum(visits) FILTER (WHERE target = 'won') AS to_won"),
        )
        .filter("state NOT IN ('start', 'won')")
        .select(
            expr("substr(state, 2) AS topic"),
            base_probability.alias("base_chance"),
            greatest(base_probability - lost_probability, lit(0.0)).alias(
                "chance_without"
            ),
        )
        .selectExpr(
            "*", "1 - try_divide(chance_without, base_chance) AS removal_effect"
        )
    )


def count_topic_transitions(registrations: DataFrame, messages: DataFrame) -> DataFrame:
    """Count transitions from ``origin`` to ``target`` up to each member's first registration.

    Both are topics. A null origin marks the start of a path; a null target marks the registration.
    """
    clicks = messages.filter(parse_flag("clicked")).selectExpr(
        "member_id", "sent_at AS time", "topic"
    )
    touchpoints = filter_valid_member_keys(clicks.dropna())
    signups = (
        filter_valid_member_keys(registrations.filter("registered_at IS NOT NULL"))
        .groupBy("member_id")
        .agg(F.min("registered_at").alias("time"))
    )
    # A registration has a null topic, so it sorts before touchpoints with the same timestamp.
    paths = with_preceding_aggregates(
        union_all([touchpoints.distinct(), signups]),
        "member_id",
        ["time", "topic"],
        find_hot_member_keys(messages),
        maxima={"previous": struct("time", "topic"), "has_registered": isnull("topic")},
    )
    return (
        paths.filter(
            "has_registered IS NOT TRUE AND coalesce(topic, previous.topic) IS NOT NULL"
        )
        .groupBy(expr("previous.topic AS origin"), expr("topic AS target"))
        .agg(count("*").alias("steps"))
    )


def _build_markov_chain(transitions: DataFrame) -> DataFrame:
    """Compute transition probabilities between the states ``start``, ``won`` and ``#<topic>``."""
    edges = transitions.selectExpr(
        "nvl('#' || origin, 'start') AS origin",
        "nvl('#' || target, 'won') AS target",
        "steps",
    )
    # Every visit to a topic has exactly one outgoing transition, counting drop-off as one.
    visited = explode(
        expr("IF(origin = 'start', array(origin, target), array(target))")
    )
    totals = (
        edges.withColumn("origin", visited).groupBy("origin").agg(expr("sum(steps) n"))
    )
    return edges.join(totals, "origin").selectExpr(
        "origin", "target", "steps / n AS chance"
    )


def _compute_expected_visits(chain: DataFrame) -> DataFrame:
    """Compute the expected ``visits`` from each ``origin`` to each ``target`` by repeated squaring.

    Each row holds the expected visits within n steps and the n-step transition probability
    (``chance``). Each join doubles n, so paths of a million steps take twenty joins.
    """
    identity = chain.selectExpr("target AS origin", "target", "1D AS visits").distinct()
    terms = union_all([chain, identity])
    while True:
        paths = columnar_checkpoint(
            terms.groupBy("origin", "target").agg(
                expr("sum(chance) AS chance"), expr("sum(visits) AS visits")
            )
        )
        if (paths.agg(F.sum("chance")).first()[0] or 0) < _CONVERGENCE_TOLERANCE:
            return paths
        prefixes = paths.filter("chance > 0").selectExpr(
            "origin", "target via", "chance reach"
        )
        extended_paths = prefixes.join(
            paths.withColumnRenamed("origin", "via"), "via"
        ).selectExpr(
            "origin", "target", "reach * chance AS chance", "reach * visits AS visits"
        )
        terms = union_all([extended_paths, paths.drop("chance")])
