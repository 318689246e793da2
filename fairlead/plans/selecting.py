"""Lead selections and their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairlead.config import Settings
from fairlead.plans.defaults import SELECTIONS, SETTINGS
from fairlead.plans.inputs import SourceLike, load_classified_leads, load_ranked_leads
from fairlead.reports import selections as views
from fairlead.reports.selections import Selections
from fairlead.scoring.scores import SUB_SCORES

_LEAD_COLUMNS = ("member_id", "lead_class", "composite_score")
_ATTRIBUTE_COLUMNS = ("region", "level_label", "recency_bucket", "no_show")


def select_leads(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Filter leads by any combination of class, region, level, recency and no-show status.

    Returns one row per selection and matching lead. Leads keep their global rank and class.
    """
    leads = load_ranked_leads(
        spark, source, settings, [*_LEAD_COLUMNS, *_ATTRIBUTE_COLUMNS, "lead_order"]
    )
    return views.select_leads(leads, selections).select(
        "selection", "member_id", "lead_order", "lead_class", "composite_score"
    )


def selection_kpis(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Compute the KPIs for each selection.

    Returns one row per selection, including empty ones, with the lead count, class A share, no-show
    share and mean score.
    """
    leads = load_classified_leads(
        spark, source, settings, [*_LEAD_COLUMNS, *_ATTRIBUTE_COLUMNS]
    )
    return views.kpis(leads, selections)


def selection_distributions(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Count each selection's leads by class, life moment and recency.

    Each of the three distributions sums to the selection's lead count.
    """
    leads = load_classified_leads(
        spark, source, settings, [*_LEAD_COLUMNS, *_ATTRIBUTE_COLUMNS, "life_moment"]
    )
    return views.distributions(leads, selections)


def selection_region_scores(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Compute the mean score for each selection's top eight regions by lead count.

    Excludes placeholder regions and regions with a single lead.
    """
    leads = load_classified_leads(
        spark, source, settings, [*_LEAD_COLUMNS, *_ATTRIBUTE_COLUMNS]
    )
    return views.region_scores(leads, selections)


def selection_noshow_by_level(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Compute the no-show rate for each selection's eight most common study levels.

    The rate is the share of leads who never attended, so it counts members, not registrations.
    """
    leads = load_classified_leads(
        spark, source, settings, [*_LEAD_COLUMNS, *_ATTRIBUTE_COLUMNS]
    )
    return views.noshow_by_level(leads, selections)


def selection_insights(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Return the most frequent region and study level of each selection, with their metrics.

    Returns one row per non-empty selection, used for the chart captions.
    """
    leads = load_classified_leads(
        spark, source, settings, [*_LEAD_COLUMNS, *_ATTRIBUTE_COLUMNS]
    )
    return views.insights(leads, selections)


def selection_top_leads(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Return the top 20 leads of each selection.

    These rows populate the dashboard table and include the three sub-scores.
    """
    leads = load_classified_leads(
        spark, source, settings, [*_LEAD_COLUMNS, *SUB_SCORES, *_ATTRIBUTE_COLUMNS]
    )
    return views.top_leads(leads, selections)
