"""Validate lead classes: response prediction, stability over time and sensitivity to weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    try_divide,
)

from fairlead.analytics.behaviour import extract_actions
from fairlead.config import ScoreRules, Weights
from fairlead.functions.times import to_interval, instant
from fairlead.operators.frames import stack
from fairlead.scoring.classes import with_classes
from fairlead.scoring.scores import composite
from fairlead.sources.readers import Tables

RESPONSE_WINDOW = timedelta(days=28)


def with_response(
    leads: DataFrame, tables: Tables, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Add ``responded``: whether a lead registered, clicked or chatted in its response window."""
    acted_at = col("acted_at")
    as_of = col("as_of")
    responders = (
        extract_actions(tables, "registration", "click", "chat")
        .filter(
            acted_at.between(
                instant(min(as_of_times)), instant(max(as_of_times) + RESPONSE_WINDOW)
            )
        )
        .withColumn("as_of", explode(array(*map(instant, as_of_times))))
        .filter((acted_at > as_of) & (acted_at <= as_of + to_interval(RESPONSE_WINDOW)))
        .selectExpr("as_of", "member_id", "true AS responded")
        .distinct()
    )
    return leads.join(responders, ["as_of", "member_id"], "left").fillna(
        {"responded": False}
    )


def compute_response_by_class(responses: DataFrame) -> DataFrame:
    """Compute the response rate per snapshot and class, and its lift over the snapshot's rate."""
    window = Window.partitionBy("as_of")
    overall_rate = F.sum("responders").over(window) / F.sum("leads").over(window)
    return (
        responses.groupBy("as_of", "lead_class")
        .agg(count("*").alias("leads"), count_if("responded").alias("responders"))
        .withColumn("response_rate", expr("responders / leads"))
        .withColumn("lift", try_divide("response_rate", overall_rate))
    )


def count_class_transitions(
    history: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Count members by class transition between consecutive snapshots.

    A null class means that the member was not a lead. ``as_of_times`` must be sorted ascending.
    """
    schedule = array(*map(instant, as_of_times))
    next_as_of = get(schedule, array_position(schedule, col("as_of")).cast("int"))
    before = history.select(
        next_as_of.alias("as_of"), "member_id", expr("lead_class old_class")
    )
    after = history.selectExpr("as_of", "member_id", "lead_class new_class")
    return (
        before.join(after, ["as_of", "member_id"], "full")
        .filter(col("as_of") > instant(as_of_times[0]))
        .groupBy("as_of", "old_class", "new_class")
        .agg(count("*").alias("members"))
    )


def count_class_changes_by_scenario(
    leads: DataFrame, scenarios: Mapping[str, Weights], rules: ScoreRules
) -> DataFrame:
    """Rescore ranked leads under each weight scenario and count them by old and new class."""
    rescored = {
        name: leads.select(
            "member_id",
            col("lead_class").alias("old_class"),
            composite(weights).alias("composite_score"),
        )
        for name, weights in scenarios.items()
    }
    return (
        with_classes(stack(rescored, "scenario"), rules, by=["scenario"])
        .groupBy("scenario", "old_class", col("lead_class").alias("new_class"))
        .agg(count("*").alias("leads"))
    )
