"""Table maintenance jobs: backfills, upserts, incremental refreshes and purges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairlead.config import Settings
from fairlead.functions.times import instant
from fairlead.maintenance.purge import WorkingCopies
from fairlead.maintenance.stores import AccountStore, MessageStore, TotalsStore
from fairlead.plans.defaults import BATCH_BOUNDARIES, HISTORY_WEEKS, SETTINGS
from fairlead.plans.inputs import SourceLike, resolve_output_folder, load_scoring_tables
from fairlead.products.feeds import WeeklyFeed
from fairlead.scoring.accounts import labelled_accounts
from fairlead.scoring.history import (
    ScoreHistory,
    rank_leads_as_of,
    weekly_snapshot_times,
)
from fairlead.sources.readers import load_tables
from fairlead.sources.schemas import ACTIVITY_TABLES, KEYED_TABLES

_REFRESHED_COLUMNS = (
    "member_id",
    "event_registrations",
    "events_attended",
    "no_show",
    "emails_received",
    "email_opened",
    "email_clicked",
    "chatbot_sessions",
    "last_interaction_at",
    "level_label",
    "composite_score",
)


def weekly_score_history(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Backfill weekly lead rankings from point-in-time warehouse data.

    Later loads never change a past week. Stored weeks are skipped, so a rerun resumes after an
    interruption, and advancing ``settings.as_of`` by exactly one week adds only that week.
    """
    tables = load_scoring_tables(spark, source, needs=["loaded_at"])
    as_of_times = weekly_snapshot_times(settings.as_of, weeks)
    history = ScoreHistory(spark, resolve_output_folder(spark, out))
    history.backfill(tables, as_of_times, settings)
    return history.read(as_of_times)


def weekly_feed_changes(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Update last week's class A feed, and list the added, retained and removed leads.

    Buyers are told whether a removed lead was only demoted or may no longer be contacted.
    Applying a week is idempotent.
    """
    last_week, this_week = as_of_times = weekly_snapshot_times(settings.as_of, 2)
    leads = rank_leads_as_of(
        load_scoring_tables(spark, source, needs=["loaded_at"]), as_of_times, settings
    )
    old_leads, new_leads = (
        leads.filter(col("as_of") == instant(as_of)) for as_of in as_of_times
    )
    feed = WeeklyFeed(spark, resolve_output_folder(spark, out), byte_order_mark)
    feed.start(old_leads, last_week.date())
    feed.advance(old_leads, new_leads, this_week.date())
    return feed.changes(this_week.date())


def member_upsert(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    boundaries: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Upsert account versions in batches into a table that also tracks consent withdrawal.

    ``boundaries`` splits the rows into batches by load time. A rerun merges only new rows and gives
    the same result as a full load. Rows without a key are quarantined.
    """
    tables = load_tables(spark, source, ["members"], needs=["loaded_at"])
    store = AccountStore(spark, resolve_output_folder(spark, out))
    store.catch_up(tables, boundaries)
    return store.read().select(
        "member_id",
        "created_at",
        "region",
        "status",
        "consent",
        "first_batch",
        "consent_withdrawn",
    )


def message_upsert(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    boundaries: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Upsert redelivered and updated rows in batches into a table with one row per message.

    Recorded engagement is never cleared, so stale, late-arriving rows cannot undo it. A rerun
    merges only new rows.
    """
    tables = load_tables(spark, source, ["messages"], needs=["loaded_at", "journey_id"])
    store = MessageStore(spark, resolve_output_folder(spark, out))
    store.catch_up(tables, boundaries)
    return store.read()


def incremental_profile_refresh(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    boundaries: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Incrementally aggregate activity into per-member totals, and score profiles from them.

    The result matches a full rebuild, but each batch reads only its own rows, and a rerun processes
    only new rows.
    """
    required_columns = [f"{name}.loaded_at" for name in ACTIVITY_TABLES]
    tables = load_scoring_tables(spark, source, needs=required_columns)
    store = TotalsStore(spark, resolve_output_folder(spark, out), settings)
    store.catch_up({name: tables[name] for name in ACTIVITY_TABLES}, boundaries)
    return store.scored_profiles(labelled_accounts(tables)).select(*_REFRESHED_COLUMNS)


def purge_closed_accounts(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Delete members with closed accounts from the working copies, and report row counts.

    Each purge also ingests new source rows; the source itself is never modified. Deleted keys are
    recorded. To resume an interrupted purge, rerun it with the same ``settings.as_of``.
    """
    tables = load_tables(spark, source, KEYED_TABLES)
    working_copies = WorkingCopies(spark, resolve_output_folder(spark, out))
    return working_copies.purge_closed_accounts(
        tables, settings.as_of.date().isoformat(), settings.contact
    )
