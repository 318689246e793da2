"""Per-member totals of registrations, messages and chats.

Each source row is mapped to a partial aggregate, and merging is associative and commutative. The
same definitions therefore support full rebuilds, incremental refreshes, streaming and the weekly
history. Map-side aggregation means a hot member key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    sort_array,
)

from fairlead.config import Settings
from fairlead.functions.reuse import reusable
from fairlead.functions.text import ENTRY_SEPARATOR, parse_flag, null_if_empty
from fairlead.operators.frames import union_all
from fairlead.sources.filters import filter_by_season, filter_valid_member_keys
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import SCHEMAS

# Profile columns that take the first non-null value across a member's registrations.
FIRST_VALUE_COLUMNS = (
    "field_interests",
    "channel_interests",
    "city",
    "registration_level",
)

# Aggregate function for each column. The preferred account version sorts first; see accounts.py.
_MERGE_FUNCTIONS: dict[str, Callable[[str], Column]] = {
    "event_registrations": F.sum,
    "events_attended": F.sum,
    "last_registration_at": F.max,
    "seasons": collect_set,
    **dict.fromkeys(FIRST_VALUE_COLUMNS, F.min),
    "emails_received": F.sum,
    "email_opened": bool_or,
    "email_clicked": bool_or,
    "last_sent_at": F.max,
    "chatbot_sessions": F.sum,
    "last_chat_at": F.max,
    "account": F.min,
}


def activity_totals_schema(settings: Settings) -> str:
    """Return the combined schema of the ``activity_totals`` DataFrames as a DDL string."""
    position_type = SCHEMAS["registrations"].types[settings.first_values_by]
    first_value_type = (
        f"struct<unplaced: boolean, position: {position_type}, value: string>"
    )
    return f"""
        member_id string, event_registrations bigint, events_attended bigint,
        last_registration_at timestamp_ntz, seasons array<string>,
        {", ".join(f"{name} {first_value_type}" for name in FIRST_VALUE_COLUMNS)},
        emails_received bigint, email_opened boolean, email_clicked boolean,
        last_sent_at timestamp_ntz, chatbot_sessions bigint, last_chat_at timestamp_ntz"""


def merge_totals(totals: DataFrame, by: Sequence[str] = ("member_id",)) -> DataFrame:
    """Merge the partial aggregates in ``totals`` into one row per member, or per ``by`` group."""
    agg_exprs = [
        _merge_expr(name) for name in totals.columns if name in _MERGE_FUNCTIONS
    ]
    return _flatten_seasons(totals.groupBy(*by).agg(*agg_exprs))


def running_totals(totals: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute cumulative totals over an ordered window."""
    cumulative_exprs = {
        name: _MERGE_FUNCTIONS[name](name).over(window)
        for name in totals.columns
        if name in _MERGE_FUNCTIONS
    }
    return _flatten_seasons(totals.withColumns(cumulative_exprs))


def registration_level() -> Column:
    """Return the visitor's study level from a registration, falling back to their group's level."""
    return coalesce(null_if_empty("level"), null_if_empty("group_level"))


def registration_totals(
    registrations_df: DataFrame, order_by: str = "registration_id"
) -> DataFrame:
    """Map each registration with a valid member key to a partial aggregate, across all seasons.

    Args:
        order_by: The sort column used to select each member's first values.
    """
    return (
        filter_valid_member_keys(registrations_df)
        .withColumns(
            {
                "registration_level": registration_level(),
                "showed_up": parse_flag("showed_up"),
            }
        )
        .selectExpr(
            "member_id",
            "loaded_at",
            "bigint(registration_id IS NOT NULL) AS event_registrations",
            "bigint(showed_up) AS events_attended",
            "registered_at AS last_registration_at",
            "array(season) AS seasons",
            *(_first_value_struct_sql(name, order_by) for name in FIRST_VALUE_COLUMNS),
        )
    )


def message_totals(messages_df: DataFrame, season: str) -> DataFrame:
    """Map each message in ``season`` with a valid member key to a partial aggregate."""
    return (
        filter_valid_member_keys(filter_by_season(messages_df, season))
        .withColumns({"opened": parse_flag("opened"), "clicked": parse_flag("clicked")})
        .selectExpr(
            "member_id",
            "loaded_at",
            "bigint(message_id IS NOT NULL) AS emails_received",
            "opened AS email_opened",
            "clicked AS email_clicked",
            "sent_at AS last_sent_at",
        )
    )


def chat_totals(chats_df: DataFrame) -> DataFrame:
    """Map each chatbot session with a valid member key to a partial aggregate, ignoring status."""
    return filter_valid_member_keys(chats_df).selectExpr(
        "member_id",
        "loaded_at",
        "bigint(chat_id IS NOT NULL) AS chatbot_sessions",
        "last_message_at AS last_chat_at",
    )


def activity_totals(tables: Tables, settings: Settings) -> list[DataFrame]:
    """Return the unmerged partial aggregates for registrations, messages and chats."""
    return [
        registration_totals(tables["registrations"], settings.first_values_by),
        message_totals(tables["messages"], settings.season),
        chat_totals(tables["chats"]),
    ]


def aggregate_activity(tables: Tables, settings: Settings) -> DataFrame:
    """Aggregate each activity table by member and union the results (up to three rows per member)."""
    return union_all(
        merge_totals(totals) for totals in activity_totals(tables, settings)
    )


def with_registration_columns(totals: DataFrame) -> DataFrame:
    """Convert merged registration totals to scalar columns and flag members who never attended."""
    return totals.withColumns(_registration_columns())


@reusable
def _registration_columns() -> dict[str, Column]:
    return {
        "seasons": array_join(sort_array("seasons"), ENTRY_SEPARATOR),
        **{name: col(f"{name}.value") for name in FIRST_VALUE_COLUMNS},
        "no_show": expr("event_registrations > 0 AND events_attended = 0"),
    }


@reusable
def _merge_expr(total: str) -> Column:
    return _MERGE_FUNCTIONS[total](total).alias(total)


def _flatten_seasons(merged_df: DataFrame) -> DataFrame:
    if "seasons" not in merged_df.columns:
        return merged_df
    return merged_df.withColumn("seasons", array_distinct(flatten("seasons")))


def _first_value_struct_sql(name: str, order_by: str) -> str:
    """Build SQL for a struct whose minimum holds the first non-null value. Null sort keys go last."""
    struct_sql = f"struct({order_by} IS NULL AS unplaced, {order_by} AS position, {name} AS value)"
    return f"IF({name} IS NULL, NULL, {struct_sql}) AS {name}"
