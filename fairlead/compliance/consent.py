"""Consent audit trail: the states of each account and their validity periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct

from fairlead.config import ContactRules
from fairlead.functions.text import parse_flag
from fairlead.functions.times import instant
from fairlead.operators.frames import union_all
from fairlead.operators.skew import find_hot_member_keys, with_preceding_aggregates
from fairlead.scoring.accounts import TOPIC_OPT_INS, account_versions
from fairlead.scoring.eligibility import is_active
from fairlead.scoring.totals import merge_totals
from fairlead.storage.folders import checkpoint


def get_account_versions(members: DataFrame) -> DataFrame:
    """Return the top-ranked ``account`` per member and load time, with its ``known_at`` timestamp.

    Rows without a load time are treated as always known and get the minimum timestamp.
    """
    versions = merge_totals(account_versions(members), by=["member_id", "loaded_at"])
    return versions.withColumn("known_at", coalesce("loaded_at", instant(datetime.min)))


def consent_history(members: DataFrame, rules: ContactRules) -> DataFrame:
    """Build an SCD Type 2 history of each account's consent, opt-ins and active status.

    A new period starts when a loaded version outranks all earlier ones and changes the state.
    ``valid_to`` is exclusive, and null for the current period.
    """

    def build_state(account_col: str) -> Column:
        return struct(
            col(f"{account_col}.consents").alias("consent"),
            *(
                parse_flag(f"{account_col}.{name}").alias(name)
                for name in TOPIC_OPT_INS
            ),
            is_active(f"{account_col}.status", rules).alias("active"),
        )

    hot_keys = find_hot_member_keys(members)
    order_cols = ["known_at", "loaded_at"]
    versions = with_preceding_aggregates(
        get_account_versions(members),
        "member_id",
        order_cols,
        hot_keys,
        minima={"reigning": col("account")},
    )
    is_change = expr("account < reigning") & (
        build_state("account") != build_state("reigning")
    )
    period = struct(
        col("loaded_at").alias("valid_from"), build_state("account").alias("state")
    )
    period_starts = versions.filter(isnull("reigning") | is_change)
    period_starts = checkpoint(
        period_starts.select("member_id", *order_cols, period.alias("period"))
    )

    # Each new period closes the previous one; an account's latest period stays open.
    period_ends = with_preceding_aggregates(
        period_starts,
        "member_id",
        order_cols,
        hot_keys,
        {"version": lit(1)},
        {"ended": col("period")},
    )
    closed_periods = period_ends.filter("version > 0").selectExpr(
        "member_id", "version", "ended AS period", "loaded_at AS valid_to"
    )
    open_periods = period_starts.groupBy("member_id").agg(
        count("*").alias("version"), F.max("period").alias("period")
    )
    return union_all([closed_periods, open_periods]).select(
        "member_id", "version", "period.valid_from", "valid_to", "period.state.*"
    )
