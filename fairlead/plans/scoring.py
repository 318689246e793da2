"""Scoring pipeline stages, from source rows to ranked leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairlead.config import Settings
from fairlead.operators.frames import stack
from fairlead.plans.defaults import SETTINGS
from fairlead.plans.inputs import SourceLike, load_ranked_leads, load_scored_profiles
from fairlead.scoring import accounts, profiles, totals
from fairlead.scoring.eligibility import with_eligibility
from fairlead.scoring.leads import rank_profiles
from fairlead.scoring.scores import SCORES
from fairlead.sources.readers import load_table, load_tables
from fairlead.sources.schemas import DIMENSIONS, PROFILE_TABLES

_ACCOUNT_COLUMNS = (
    "member_id",
    "created_at",
    "birth_date",
    "email",
    "phone",
    "level",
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
    *accounts.TOPIC_OPT_INS,
    "status",
)
_REGISTRATION_COLUMNS = (
    "member_id",
    "event_registrations",
    "events_attended",
    "last_registration_at",
    "seasons",
    "field_interests",
    "channel_interests",
    "city",
    "no_show",
    "registration_level",
)
_LEAD_COLUMNS = (
    "member_id",
    "lead_order",
    "lead_class",
    "composite_score",
    "life_moment",
    "estimated_age",
    "recency_bucket",
    "region",
    "level_label",
    "no_show",
)


def dimension_lookup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Deduplicate the four dimension tables to one label per id and report conflicting labels.

    Conflicts resolve to the minimum label, so the result does not depend on row order.
    """
    tables = load_tables(spark, source, list(DIMENSIONS))
    return stack(
        {name: accounts.deduplicate_dimension(tables[name]) for name in tables},
        "dimension",
    )


def resolve_members(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Select the latest version of each account and resolve its dimension ids to labels.

    All fields come from the most recently created row. On a tie, a row without consent is preferred.
    """
    tables = load_tables(spark, source, ["members", *DIMENSIONS])
    return accounts.labelled_accounts(tables).select(*_ACCOUNT_COLUMNS)


def registration_rollup(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Aggregate fair registrations per member across all seasons.

    Returns registration and attendance counts, the seasons, and the first level, interests and city
    that the member provided. A no-show is a member who registered but never attended.
    """
    registrations = load_table(spark, source, "registrations")
    member_totals = totals.merge_totals(
        totals.registration_totals(registrations, settings.first_values_by)
    )
    return totals.with_registration_columns(member_totals).select(
        *_REGISTRATION_COLUMNS
    )


def message_rollup(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Aggregate the messages sent to each member this season.

    Returns the message count, the latest send time, and whether any message was opened or clicked.
    """
    messages = load_table(spark, source, "messages")
    return totals.merge_totals(totals.message_totals(messages, settings.season))


def chat_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate guidance assistant sessions per member.

    Returns the session count, regardless of status, and the time of the latest message.
    """
    return totals.merge_totals(totals.chat_totals(load_table(spark, source, "chats")))


def build_profiles(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Combine account, registrations, messages and chats into one profile per registrant.

    Includes registrants without an account. Excludes members who never registered for a fair.
    """
    tables = load_tables(spark, source, PROFILE_TABLES)
    return profiles.build_profiles(tables, settings).select(*profiles.PROFILE_COLUMNS)


def score_profiles(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the freshness, intent, completeness and composite scores for every profile.

    All four scores range from 0 to 100, with two decimal places.
    """
    return load_scored_profiles(spark, source, settings).select("member_id", *SCORES)


def classify_profiles(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute each profile's exact rank by ascending score and assign classes by percentile.

    The bottom 55% are C, the next 30% B and the top 15% A, regardless of contact eligibility.
    """
    columns = ["member_id", "composite_score", "score_rank", "lead_class"]
    return rank_profiles(
        load_scored_profiles(spark, source, settings), settings, columns
    )


def member_eligibility(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Evaluate each account's contact eligibility against the consent, age and status rules.

    Returns a flag for each rule so that exclusions can be explained.
    """
    latest_accounts = accounts.current_accounts(load_table(spark, source, "members"))
    return with_eligibility(latest_accounts, settings.as_of, settings.contact).select(
        "member_id", "consent", "adult", "active", "eligible", "estimated_age"
    )


def life_moments(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Assign each profile one life-moment segment based on opt-ins, study field, level and chats.

    Finance takes precedence over housing, coaching and course choice; the remaining profiles are
    undifferentiated.
    """
    return load_scored_profiles(spark, source, settings, unused=["messages"]).select(
        "member_id", "life_moment"
    )


def activate_leads(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Rank and classify eligible registrants, and include their segment, age and recency.

    This is the base table for all lead products. Classes are assigned across leads only, and
    lead_order 1 is the top lead.
    """
    return load_ranked_leads(spark, source, settings, _LEAD_COLUMNS)
