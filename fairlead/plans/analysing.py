"""Analytics jobs for members, mailings, fairs and lead scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fairlead.analytics import (
    attribution,
    behaviour,
    fairs,
    identity,
    mailings,
    score_checks,
)
from fairlead.analytics.raking import compute_raking_weights
from fairlead.analytics.trials import estimate_followup_effect
from fairlead.config import Settings, Weights
from fairlead.plans.defaults import HISTORY_WEEKS, SETTINGS, WEIGHT_SCENARIOS
from fairlead.plans.inputs import (
    SourceLike,
    load_classified_leads,
    load_scored_profiles,
    load_scoring_tables,
)
from fairlead.scoring.accounts import current_accounts
from fairlead.scoring.history import rank_leads_as_of, weekly_snapshot_times
from fairlead.scoring.leads import classify_leads, scored_profiles
from fairlead.scoring.scores import SUB_SCORES
from fairlead.sources.readers import load_table, load_tables
from fairlead.sources.schemas import ACTIVITY_TABLES, KEYED_TABLES


def member_actions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build a numbered timeline of each member's actions across fairs, mailings and chats.

    An action is a registration, attendance, click or chat. Each row includes the seconds since the
    previous action.
    """
    tables = load_tables(spark, source, ACTIVITY_TABLES, needs=["arrived_at"])
    return behaviour.build_member_timelines(tables)


def signup_funnel(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the accounts that register, attend and stay engaged, by acquisition source.

    Funnel stages must occur in that order; staying engaged means a click or chat within 30 days of
    attending. Shows which sources acquire valuable members.
    """
    return behaviour.signup_funnel(
        load_tables(spark, source, KEYED_TABLES, needs=["arrived_at"])
    )


def cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute member retention by monthly signup cohort.

    Returns one row per cohort and month since signup, with the share of accounts active in that
    month.
    """
    tables = load_tables(spark, source, KEYED_TABLES, needs=["arrived_at"])
    return behaviour.compute_cohort_retention(tables)


def declared_changes(
    spark: SparkSession, source: SourceLike, order_by: str = "registered_at"
) -> DataFrame:
    """Find registrants whose level, interests or fair city changed since their first registration.

    Profiles keep only the first values, so these registrants' profiles may be stale.
    """
    registrations = load_table(spark, source, "registrations", needs=[order_by])
    return behaviour.find_attribute_changes(registrations, order_by)


def registration_attribution(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Attribute each registration to the last message the member clicked in the preceding week.

    Returns one row per member and registration time. The journey is null if no click qualifies.
    """
    tables = load_tables(
        spark, source, ["registrations", "messages"], needs=["journey_id"]
    )
    return attribution.attribute_last_click(**tables)


def topic_removal_effects(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each mailing topic's removal effect on the probability of a first registration.

    Unlike last-click attribution, this also credits topics early in the conversion path. Returns
    one row per topic.
    """
    tables = load_tables(spark, source, ["registrations", "messages"], needs=["topic"])
    return attribution.compute_topic_removal_effects(**tables)


def journey_performance(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compare each journey's reach and response with the campaign system's reported metrics.

    Redelivered messages are counted once. Journeys present in only one of the two systems are
    included.
    """
    tables = load_tables(spark, source, ["messages", "campaigns"], needs=["journey_id"])
    return mailings.compute_journey_performance(**tables, season=settings.season)


def contact_pressure(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each member's peak send count in a rolling seven-day window, to detect over-mailing.

    Returns one row per member, with total sends, the peak, and when it was first reached.
    """
    return mailings.contact_pressure(load_table(spark, source, "messages"))


def unsubscribe_suppression(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Find leads who unsubscribed from a message, and count the messages sent to them since.

    Their accounts still show consent, so the contact rules do not filter them out.
    """
    tables = load_scoring_tables(spark, source)
    leads = classify_leads(
        scored_profiles(tables, settings), settings, ["member_id", "lead_class"]
    )
    return mailings.find_unsubscribed_leads(leads, tables["messages"])


def followup_trial_effect(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Estimate the effect of a follow-up on the no-show return rate in the randomised trial.

    Returns one overall row and one per ticket category, each with a 95% margin of error. This is
    the benchmark for reengagement_uplift, which estimates per-member effects from observational
    data.
    """
    return estimate_followup_effect(
        load_table(spark, source, "followup_trial"), settings.as_of
    )


def interest_demand(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank the five most requested study fields at each fair, for exhibitors.

    Members are counted once per fair and field. Shares are relative to all the fair's registrants.
    """
    return fairs.interest_demand(load_table(spark, source, "registrations"))


def fair_audience_overlap(spark: SparkSession, source: SourceLike) -> DataFrame:
    """For each fair, find the five other fairs with the highest registrant overlap.

    Overlap is the Jaccard similarity of the two member sets. When it is high, an exhibitor gains
    little from a stand at both.
    """
    return fairs.compute_audience_overlap(load_table(spark, source, "registrations"))


def shared_contact_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group accounts linked by shared emails or phones, so that no contact is sold twice.

    Returns one row per account, with its group's minimum key and size. Contact values shared by
    more than 20 accounts are treated as placeholders.
    """
    return identity.shared_contact_groups(
        current_accounts(load_table(spark, source, "members"))
    )


def near_duplicate_emails(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find account pairs whose emails differ by a single edit, as merge candidates.

    Matching is exhaustive. Only member keys are returned, never addresses.
    """
    return identity.find_near_duplicate_emails(
        current_accounts(load_table(spark, source, "members"))
    )


def score_backtest(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    weeks: int = 4,
) -> DataFrame:
    """Backtest weekly lead classes against responses in the following four weeks.

    A response is a registration, click or chat. Lift above 1 means that a class exceeded the
    overall response rate.
    """
    tables = load_scoring_tables(spark, source, needs=["loaded_at"])
    as_of_times = weekly_snapshot_times(
        settings.as_of - score_checks.RESPONSE_WINDOW, weeks
    )
    responses = score_checks.with_response(
        rank_leads_as_of(tables, as_of_times, settings), tables, as_of_times
    )
    return score_checks.compute_response_by_class(responses)


def class_transitions(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Count week-over-week class transitions, to show how quickly a sold list goes stale.

    A null class means the member was not a lead that week.
    """
    as_of_times = weekly_snapshot_times(settings.as_of, weeks)
    history = rank_leads_as_of(
        load_scoring_tables(spark, source, needs=["loaded_at"]), as_of_times, settings
    )
    return score_checks.count_class_transitions(history, as_of_times)


def weight_sensitivity(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    scenarios: Mapping[str, Weights] = WEIGHT_SCENARIOS,
) -> DataFrame:
    """Count the leads that would change class under alternative score weights.

    Returns one row per scenario, old class and new class. Few changes indicate low sensitivity to
    the weights.
    """
    leads = load_classified_leads(
        spark, source, settings, ["member_id", "lead_class", *SUB_SCORES]
    )
    return score_checks.count_class_changes_by_scenario(
        leads, scenarios, settings.scoring
    )


def lead_raking_weights(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute raking weights that make the leads representative of all registrants.

    Consenting members are not a random sample. The weights restore the marginal distributions of
    region, level and acquisition source.
    """
    unused = ["messages", "chats", "dim_domain"]
    return compute_raking_weights(load_scored_profiles(spark, source, settings, unused))
