"""Freshness, intent and completeness scores (0 to 100 each) and their weighted composite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, isnotnull, lit, tanh, when

from fairlead.config import ScoreRules, Weights
from fairlead.functions.numbers import clamp_score, round_half_even
from fairlead.functions.reuse import reusable
from fairlead.functions.times import AsOfTime, elapsed_days

SUB_SCORES = ("score_freshness", "score_intent", "score_completeness")
SCORES = (*SUB_SCORES, "composite_score")


def with_scores(
    profiles_df: DataFrame, as_of: AsOfTime, rules: ScoreRules
) -> DataFrame:
    """Add the three sub-scores and the composite score."""
    return profiles_df.withColumns(
        {
            "score_freshness": freshness(as_of, rules),
            "score_intent": intent(rules),
            "score_completeness": completeness(rules),
        }
    ).withColumn("composite_score", composite(rules.weights))


@reusable
def freshness(as_of: AsOfTime, rules: ScoreRules) -> Column:
    """Score the recency of the last interaction, starting at 100 with daily exponential decay."""
    days_inactive = coalesce(
        elapsed_days("last_interaction_at", as_of), lit(rules.days_if_undated)
    )
    return clamp_score(exp(days_inactive * -rules.daily_decay) * 100)


@reusable
def intent(rules: ScoreRules) -> Column:
    """Score member engagement. The tanh curve saturates to limit the effect of any one signal."""
    points = sum(
        coalesce(col(signal).cast("bigint"), lit(0)) * weight
        for signal, weight in rules.intent_points.items()
    )
    return clamp_score(tanh(points / rules.intent_scale) * 100)


@reusable
def completeness(rules: ScoreRules) -> Column:
    """Score profile completeness by summing the points for each populated field.

    Any non-null value counts as populated, even if it is malformed. ``level_label`` is never
    null, so it counts only when non-empty.
    """

    def is_populated(name: str) -> Column:
        return col(name) != "" if name == "level_label" else isnotnull(name)

    return clamp_score(
        sum(
            when(is_populated(name), points).otherwise(0)
            for name, points in rules.completeness_points.items()
        )
    )


@reusable
def composite(weights: Weights) -> Column:
    """Compute the weighted sum of the rounded sub-scores, to two decimal places."""
    return round_half_even(
        col("score_freshness") * weights.freshness
        + col("score_intent") * weights.intent
        + col("score_completeness") * weights.completeness,
        2,
    )
