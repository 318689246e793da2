"""Reports on profiles, leads and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairlead.config import Settings
from fairlead.plans.defaults import SETTINGS
from fairlead.plans.inputs import (
    SourceLike,
    load_classified_leads,
    load_ranked_leads,
    load_scored_profiles,
    load_unranked_leads,
)
from fairlead.reports import activity, leads, population
from fairlead.sources.readers import load_table


def profile_coverage(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute profile completeness and the coverage of each signal.

    Returns one row. A sudden drop in coverage usually indicates a broken join to a source table.
    """
    return population.profile_coverage(
        load_scored_profiles(spark, source, settings, unused=["dim_level"])
    )


def score_summary(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the exact mean, spread, quartiles and range of the composite score.

    Returns one row across all profiles, used to monitor score drift between runs.
    """
    return population.score_summary(load_scored_profiles(spark, source, settings))


def compliance_funnel(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Count the profiles excluded by the consent, age and status rules, by reason.

    Returns one row, with each profile counted under the first rule it fails. Also reports how many
    leads passed with an unknown age.
    """
    unused_tables = ["messages", "chats", "dim_level", "dim_domain"]
    return population.compliance_funnel(
        load_scored_profiles(spark, source, settings, unused_tables)
    )


def class_distribution(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the class distribution for all profiles and for leads.

    Always returns six rows, with counts and shares.
    """
    return population.class_distribution(
        load_scored_profiles(spark, source, settings), settings.scoring
    )


def global_kpis(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the dashboard's top-level KPIs.

    Returns one row: lead counts in total and by class, the median lead score, the number of no-show
    leads and the number of scored profiles.
    """
    return population.global_kpis(
        load_scored_profiles(spark, source, settings), settings.scoring
    )


def activation_summary(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Count leads by class, life moment and no-show status.

    Returns one row per section and label, with its share of all leads.
    """
    return leads.activation_summary(
        load_unranked_leads(spark, source, settings), settings.scoring
    )


def segment_distribution(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Rank life moments by lead count.

    Shows which partner audiences are large enough to offer.
    """
    return leads.segment_distribution(
        load_unranked_leads(spark, source, settings, unused=["messages"])
    )


def recency_distribution(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Count leads by recency bucket.

    Always returns five rows. Leads whose last interaction is a scheduled message are excluded.
    """
    unused_tables = ["dim_level", "dim_domain"]
    return leads.recency_distribution(
        load_unranked_leads(spark, source, settings, unused_tables)
    )


def region_scores(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the mean score for the top ten regions by lead count.

    Region names are not normalised. Regions with fewer than three leads are excluded.
    """
    return leads.region_scores(load_unranked_leads(spark, source, settings))


def facet_values(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """List the available values for each dashboard filter.

    Regions, levels and life moments come from the lead data; classes and recency buckets are fixed.
    """
    return leads.facet_values(
        load_unranked_leads(spark, source, settings, unused=["messages"])
    )


def facet_cube(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Precompute the KPIs for every combination of the five dashboard filters.

    This lets a dashboard serve any filter with a lookup, without loading the leads.
    """
    columns = [*leads.FACETS, "composite_score"]
    return leads.facet_cube(load_classified_leads(spark, source, settings, columns))


def display_records(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Render all leads as plain text records for the dashboard table.

    Nulls become empty strings, and booleans become "True" or "False".
    """
    return leads.display_records(
        load_ranked_leads(spark, source, settings, leads.DISPLAY_COLUMNS)
    )


def noshow_by_level(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the no-show rate for the eight most common study levels, across all registrations.

    Counts rows rather than distinct members, including anonymous registrations.
    """
    return activity.noshow_by_level(load_table(spark, source, "registrations"))


def typed_campaigns(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Parse the dates and counts in this season's campaign rows and add a week column.

    Malformed rows are kept: invalid dates become null and invalid counts become 0.
    """
    campaigns = load_table(
        spark, source, "campaigns", needs=["total_clicks", "unsubscribes"]
    )
    return activity.typed_campaigns(campaigns, settings.season)


def campaign_click_rate(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the click rate for this season's top six services by send volume.

    The rate is unique clicks per hundred sends, as reported by the campaign system.
    """
    return activity.campaign_click_rate(
        load_table(spark, source, "campaigns"), settings.season
    )


def weekly_chats(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count assistant sessions started and ended in the latest 16 weeks with activity.

    Weeks run from Monday to Sunday. Anonymous and duplicate rows are included.
    """
    return activity.weekly_chats(load_table(spark, source, "chats"))
