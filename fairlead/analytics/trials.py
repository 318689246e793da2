"""Analysis of the randomised trial of follow-up messages to fair no-shows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr, grouping

from fairlead.functions.times import instant
from fairlead.sources.filters import filter_valid_member_keys

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def estimate_followup_effect(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate the effect of follow-up assignment on return rate, overall and by ticket category.

    The unit of randomisation and analysis is the member-fair pair, labelled with its minimum
    category. Arms are compared as assigned, whether or not a message was sent (intention to treat),
    to preserve randomisation. ``effect_if_reached`` is the complier average causal effect.
    """
    cutoff = instant(as_of)
    units = (
        filter_valid_member_keys(tickets.filter("event_code IS NOT NULL"))
        .groupBy("member_id", "event_code")
        .agg(
            F.min("category").alias("category"),
            bool_and("holdout").alias("holdout"),
            bool_or(col("sent_at") <= cutoff).eqNullSafe(True).alias("reached"),
            bool_or(col("reused_at") <= cutoff).eqNullSafe(True).alias("returned"),
        )
    )
    arm_metrics = [
        expr(f"{agg_expr} FILTER (WHERE {arm_filter}) AS {arm}_{name}")
        for arm, arm_filter in {"treated": "NOT holdout", "holdout": "holdout"}.items()
        for name, agg_expr in {
            "cases": "count(*)",
            "rate": "avg(int(returned))",
            "reach": "avg(int(reached))",
        }.items()
    ]
    variance = " + ".join(
        f"{a}_rate * (1 - {a}_rate) / {a}_cases" for a in ("treated", "holdout")
    )
    return (
        units.rollup("category")
        .agg((grouping("category") == 1).alias("overall"), *arm_metrics)
        .filter("treated_cases + holdout_cases > 0")
        .selectExpr(
            *("overall", "category", "treated_cases", "holdout_cases"),
            *("treated_rate", "holdout_rate"),
            "treated_rate - holdout_rate AS effect",
            f"{Z_95}D * sqrt({variance}) AS margin",
            "try_divide(effect, treated_reach - holdout_reach) AS effect_if_reached",
        )
    )
