"""Member behaviour over time across fairs, mailings and chats."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from fairlead.functions.text import parse_flag
from fairlead.functions.times import to_interval, month_start, seconds_between
from fairlead.operators.frames import stack
from fairlead.operators.skew import (
    HotKeys,
    find_hot_member_keys,
    with_preceding_aggregates,
    salted_join,
)
from fairlead.scoring.accounts import current_accounts
from fairlead.scoring.totals import FIRST_VALUE_COLUMNS, registration_level
from fairlead.sources.filters import filter_valid_member_keys
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import ACTIVITY_TABLES

# Maps each action kind to (source table, timestamp column, required flag column or None).
# Clicks have no timestamp of their own, so they use the send time.
ACTION_SOURCES = {
    "registration": ("registrations", "registered_at", None),
    "attendance": ("registrations", "arrived_at", "showed_up"),
    "click": ("messages", "sent_at", "clicked"),
    "chat": ("chats", "created_at", None),
}

ENGAGEMENT_WINDOW = timedelta(days=30)


def extract_actions(tables: Tables, *kinds: str) -> DataFrame:
    """Return ``kind``, ``member_id`` and ``acted_at`` for timestamped actions of the given kinds.

    Defaults to all kinds. Rows are not deduplicated. Supports streaming DataFrames.
    """
    actions = {}
    for kind in kinds or ACTION_SOURCES:
        table, timestamp_col, required_flag = ACTION_SOURCES[kind]
        df = (
            tables[table].filter(parse_flag(required_flag))
            if required_flag
            else tables[table]
        )
        actions[kind] = df.select("member_id", col(timestamp_col).alias("acted_at"))
    return filter_valid_member_keys(
        stack(actions, "kind").filter("acted_at IS NOT NULL")
    )


def build_member_timelines(tables: Tables) -> DataFrame:
    """Number each member's distinct actions chronologically and add the seconds between them."""
    steps = with_preceding_aggregates(
        extract_actions(tables).distinct(),
        "member_id",
        ["acted_at", "kind"],
        _find_skewed_activity_keys(tables),
        sums={"earlier_steps": lit(1)},
        maxima={"previous_at": col("acted_at")},
    )
    return steps.select(
        "member_id",
        expr("earlier_steps + 1 AS step"),
        "kind",
        "acted_at",
        seconds_between("previous_at", "acted_at").cast("bigint").alias("gap_seconds"),
    )


def signup_funnel(
    tables: Tables, engaged_within: timedelta = ENGAGEMENT_WINDOW
) -> DataFrame:
    """Count accounts that register, then attend, then click or chat, by acquisition source."""
    hot_keys = _find_skewed_activity_keys(tables)

    def add_stage(
        accounts: DataFrame, stage: str, kinds: list[str], in_window: Column
    ) -> DataFrame:
        """Add the timestamp of each account's earliest qualifying action for the funnel stage."""
        candidates = salted_join(
            extract_actions(tables, *kinds), accounts, ["member_id"], hot_keys, "right"
        )
        earliest = F.min(when(in_window, col("acted_at")))
        return candidates.groupBy(*accounts.columns).agg(earliest.alias(stage))

    time_since_fair = expr("acted_at - attended")
    stages = {
        "registered": (
            ["registration"],
            expr("created_at IS NULL OR acted_at >= created_at"),
        ),
        "attended": (["attendance"], expr("acted_at >= registered")),
        "engaged": (
            ["click", "chat"],
            expr("acted_at > attended")
            & (time_since_fair <= to_interval(engaged_within)),
        ),
    }
    accounts = current_accounts(tables["members"])
    funnel = accounts.select("member_id", "acquisition_source", "created_at")
    for stage, (kinds, in_window) in stages.items():
        funnel = add_stage(funnel, stage, kinds, in_window)
    return funnel.groupBy("acquisition_source").agg(
        count("*").alias("accounts"), *(count(stage).alias(stage) for stage in stages)
    )


def compute_cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by account creation month."""
    cohorts = (
        current_accounts(tables["members"])
        .filter("created_at IS NOT NULL")
        .select("member_id", month_start("created_at").alias("cohort_month"))
    )
    # The collected set is bounded by the number of calendar months, even for hot keys.
    months = collect_set(month_start("acted_at")).alias("months")
    active_months = extract_actions(tables).groupBy("member_id").agg(months)
    # Add one null-month row per account; counting these rows gives the cohort size.
    month = expr("explode(array_append(coalesce(months, array()), date(NULL)))")
    cohort_size = F.max(expr("IF(months_since IS NULL, active_members, NULL)"))
    return (
        cohorts.join(active_months, "member_id", "left")
        .withColumn("month", month)
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_members"))
        .withColumn("cohort_size", cohort_size.over(Window.partitionBy("cohort_month")))
        .filter("months_since >= 0")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_members",
            "active_members / cohort_size AS retention",
        )
    )


def find_attribute_changes(
    registrations: DataFrame, order_by: str = "registered_at"
) -> DataFrame:
    """Find member attributes whose first and latest values differ, with both timestamps.

    Rows with a null ``order_by`` value are ignored. Ties resolve to the smallest value.
    """
    attributes = filter_valid_member_keys(
        registrations.filter(isnotnull(order_by))
    ).withColumns(
        {"registration_level": registration_level(), "given_at": col(order_by)}
    )
    history = attributes.groupBy("member_id", "given_at").agg(
        *(F.min(name).alias(name) for name in FIRST_VALUE_COLUMNS)
    )
    timestamped_value = struct("given_at", "value")
    return (
        history.unpivot(
            ["member_id", "given_at"], list(FIRST_VALUE_COLUMNS), "attribute", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("member_id", "attribute")
        .agg(
            F.min(timestamped_value).alias("first"),
            F.max(timestamped_value).alias("latest"),
        )
        .filter("first.value != latest.value")
        .selectExpr(
            "member_id",
            "attribute",
            *(f"{prefix}.value AS {prefix}_value" for prefix in ("first", "latest")),
            *(f"{prefix}.given_at AS {prefix}_at" for prefix in ("first", "latest")),
        )
    )


def _find_skewed_activity_keys(tables: Tables) -> HotKeys:
    return find_hot_member_keys(*(tables[name] for name in ACTIVITY_TABLES))
