"""Build one profile per fair registrant by joining accounts, registrations, messages and chats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, lit, when, zeroifnull

from fairlead.config import Settings
from fairlead.functions.reuse import reusable
from fairlead.functions.text import (
    NULL_STRINGS,
    UNANSWERED,
    entry_label,
    first_entry,
    null_if_empty,
)
from fairlead.scoring.accounts import labelled_accounts
from fairlead.scoring.totals import (
    activity_totals,
    merge_totals,
    with_registration_columns,
)
from fairlead.sources.readers import Tables

PROFILE_COLUMNS = (
    "member_id",
    "event_registrations",
    "events_attended",
    "last_registration_at",
    "seasons",
    "field_interests",
    "channel_interests",
    "city",
    "no_show",
    "created_at",
    "birth_date",
    "email",
    "phone",
    "gender",
    "acquisition_source",
    "profile",
    "domain",
    "track",
    "region",
    "department",
    "country",
    "consent",
    "optin_publisher",
    "optin_finance",
    "optin_housing",
    "optin_coaching",
    "status",
    "emails_received",
    "email_opened",
    "email_clicked",
    "last_sent_at",
    "chatbot_sessions",
    "last_chat_at",
    "last_interaction_at",
    "level",
    "level_label",
)


def build_profiles(tables: Tables, settings: Settings) -> DataFrame:
    """Build a profile for every registrant with a valid member key, with or without an account.

    Each table is aggregated to one row per member before joining. This prevents join fan-out
    from inflating counts, and the joins reuse the single shuffle that each table needs.
    """
    registrations_df, messages_df, chats_df = map(
        merge_totals, activity_totals(tables, settings)
    )
    return finalize_profiles(
        join_member_tables(
            registrations_df, labelled_accounts(tables), messages_df, chats_df
        )
    )


def join_member_tables(left_df: DataFrame, *right_dfs: DataFrame) -> DataFrame:
    """Left-join tables with one row per member. All scale with member count, so none is broadcast."""
    for right_df in right_dfs:
        left_df = left_df.join(right_df.hint("merge"), "member_id", "left")
    return left_df


def finalize_profiles(members_df: DataFrame) -> DataFrame:
    """Derive registrant profiles from merged activity totals combined with labelled accounts.

    The account's study level takes precedence over the registration's. A message sent to the
    member counts as an interaction even if it was never opened.
    """
    registrants_df = with_registration_columns(
        members_df.filter("event_registrations IS NOT NULL")
    )
    return registrants_df.withColumns(_profile_columns()).drop("registration_level")


def level_label(level: Column | str) -> Column:
    """Extract the first entry's label from a delimited study level, or an empty string if missing."""
    label = entry_label(first_entry(level))
    return when(~label.isin(*NULL_STRINGS, UNANSWERED), label).otherwise("")


@reusable
def _profile_columns() -> dict[str, Column]:
    level = coalesce(null_if_empty("level"), "registration_level")
    timestamp_columns = (
        "last_registration_at",
        "last_sent_at",
        "last_chat_at",
        "created_at",
    )
    return {
        **{name: zeroifnull(name) for name in ("emails_received", "chatbot_sessions")},
        **{
            name: coalesce(name, lit(False))
            for name in ("email_opened", "email_clicked")
        },
        "last_interaction_at": greatest(*timestamp_columns),
        "level": level,
        "level_label": level_label(level),
    }
