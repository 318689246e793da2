"""Build leads (scored registrants who are eligible for contact) from the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fairlead.config import Settings
from fairlead.functions.times import AsOfTime
from fairlead.scoring.classes import lead_class, with_classes
from fairlead.scoring.eligibility import with_eligibility
from fairlead.scoring.profiles import build_profiles
from fairlead.scoring.scores import with_scores
from fairlead.scoring.segments import life_moment, recency_bucket
from fairlead.sources.readers import Tables
from fairlead.storage.folders import checkpoint

_RANKING_COLUMNS = ("lead_order", "score_rank", "lead_class")


def score_profiles(
    profiles_df: DataFrame, settings: Settings, as_of: AsOfTime | None = None
) -> DataFrame:
    """Add the row-level score, eligibility and segment columns to profiles.

    Args:
        as_of: Reference time that overrides ``settings.as_of``, such as a timestamp column.
    """
    reference_time = settings.as_of if as_of is None else as_of
    scored_df = with_scores(profiles_df, reference_time, settings.scoring)
    return with_eligibility(scored_df, reference_time, settings.contact).withColumns(
        {"life_moment": life_moment(), "recency_bucket": recency_bucket(reference_time)}
    )


def scored_profiles(tables: Tables, settings: Settings) -> DataFrame:
    """Lazily build and score every registrant's profile. Unused tables and columns are not read."""
    return score_profiles(build_profiles(tables, settings), settings)


def rank_profiles(
    scored_df: DataFrame,
    settings: Settings,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank and classify scored profiles, pruning unneeded columns before the sort.

    ``columns`` may include ``lead_order``, ``score_rank`` and ``lead_class``. The result is sorted
    by descending score.
    """
    unranked_df = _select_ranking_inputs(scored_df, [*by, *columns])
    return with_classes(unranked_df, settings.scoring, by).selectExpr(*columns)


def rank_leads(
    scored_df: DataFrame,
    settings: Settings,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Filter to eligible profiles, then rank them. See ``rank_profiles``."""
    return rank_profiles(scored_df.filter("eligible"), settings, columns, by)


def classify_leads(
    scored_df: DataFrame, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Assign ``lead_class`` to eligible profiles without sorting, and select ``columns``."""
    leads_df = checkpoint(_select_ranking_inputs(scored_df.filter("eligible"), columns))
    return leads_df.withColumn(
        "lead_class", lead_class(leads_df, settings.scoring)
    ).selectExpr(*columns)


def _select_ranking_inputs(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    required_columns = dict.fromkeys(["member_id", "composite_score", *columns])
    return scored_df.selectExpr(
        *(name for name in required_columns if name not in _RANKING_COLUMNS)
    )
