"""Filter ranked leads by facet and compute metrics for each selection.

All selections are evaluated in a single pass: each lead is tagged with the selections it matches,
and every metric is grouped by that tag. Classes are never recomputed within a selection.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from fairlead.functions.numbers import mean_score, percent, whole_percent
from fairlead.operators.frames import count_with_zero_fill, literal_frame, union_all
from fairlead.operators.ranking import top_k
from fairlead.reports import leads as lead_reports
from fairlead.scoring.classes import CLASSES
from fairlead.scoring.segments import OLDEST_BUCKET, RECENCY_BUCKETS

# Placeholder values excluded from a selection's region and level charts.
BLANK_REGIONS = ("", "—", "nan", "None")
BLANK_LEVELS = ("", "—")


@dataclass(frozen=True)
class Selection:
    """Equality filters on lead facets, combined with AND. ``None`` matches any value."""

    lead_class: str | None = None
    region: str | None = None
    level_label: str | None = None
    recency_bucket: str | None = None
    no_show: bool | None = None

    def condition(self) -> Column:
        """Build the filter predicate to apply to ranked leads."""
        filters = [
            col(name) == value
            for name, value in asdict(self).items()
            if value is not None
        ]
        return reduce(and_, filters, lit(True))


Selections = Mapping[str, Selection]


def select_leads(leads: DataFrame, selections: Selections) -> DataFrame:
    """Return one row per lead and matching selection, named in the ``selection`` column."""
    tags = array(
        *(when(selection.condition(), name) for name, selection in selections.items())
    )
    return leads.select(explode(tags).alias("selection"), "*").filter(
        "selection IS NOT NULL"
    )


def kpis(leads: DataFrame, selections: Selections) -> DataFrame:
    """Compute size, class A share, no-show share and mean score per selection, even if empty."""
    selection_names = literal_frame(
        leads.sparkSession, zip(selections), "selection string"
    )
    lead_count = count("member_id")
    class_a = count_if(col("lead_class") == "A")
    no_shows = count_if("no_show")
    return (
        union_all([select_leads(leads, selections), selection_names])
        .groupBy("selection")
        .agg(
            lead_count.alias("leads"),
            class_a.alias("class_a"),
            whole_percent(class_a, lead_count).alias("class_a_percent"),
            no_shows.alias("no_shows"),
            whole_percent(no_shows, lead_count).alias("no_show_percent"),
            mean_score("composite_score").alias("mean_score"),
        )
    )


def distributions(leads: DataFrame, selections: Selections) -> DataFrame:
    """Count leads by class, life moment and recency. Each chart sums to its selection's size."""
    expected_keys = [
        (name, chart, label)
        for name in selections
        for chart, labels in {"class": CLASSES, "recency": RECENCY_BUCKETS}.items()
        for label in labels
    ]
    expected_df = literal_frame(
        leads.sparkSession,
        expected_keys,
        "selection string, chart string, label string",
    )
    chart_cols = [
        col("lead_class").alias("class"),
        col("life_moment"),
        coalesce("recency_bucket", lit(OLDEST_BUCKET)).alias("recency"),
    ]
    unpivoted = select_leads(leads, selections).unpivot(
        "selection", chart_cols, "chart", "label"
    )
    return count_with_zero_fill(unpivoted, expected_df, "leads")


def region_scores(
    leads: DataFrame, selections: Selections, k: int = 8, min_leads: int = 2
) -> DataFrame:
    """Compute mean scores for each selection's top ``k`` non-blank regions by lead count."""
    leads_with_region = select_leads(leads, selections).filter(
        ~col("region").isin(*BLANK_REGIONS)
    )
    return lead_reports.region_scores(leads_with_region, k, min_leads, by=["selection"])


def noshow_by_level(leads: DataFrame, selections: Selections, k: int = 8) -> DataFrame:
    """Compute lead no-show rates for the ``k`` most common levels in each selection."""
    level_stats = (
        select_leads(leads, selections)
        .filter(~col("level_label").isin(*BLANK_LEVELS))
        .groupBy("selection", "level_label")
        .agg(count("*").alias("leads"), count_if("no_show").alias("no_shows"))
        .withColumn("no_show_rate", percent("no_shows", "leads"))
    )
    return top_k(level_stats, k, [desc("leads"), "level_label"], by=["selection"])


def insights(leads: DataFrame, selections: Selections) -> DataFrame:
    """Return the most frequent region and level of each non-empty selection, with their metrics."""
    top_region = region_scores(leads, selections, k=1, min_leads=1).selectExpr(
        "selection",
        "region AS top_region",
        "leads AS region_leads",
        "mean_score AS region_mean_score",
    )
    top_level = noshow_by_level(leads, selections, k=1).select(
        "selection",
        col("level_label").alias("top_level"),
        col("leads").alias("level_leads"),
        col("no_shows").alias("level_no_shows"),
        whole_percent("no_shows", "leads").alias("level_no_show_percent"),
    )
    non_empty = select_leads(leads, selections).select("selection").distinct()
    return non_empty.join(top_region, "selection", "left").join(
        top_level, "selection", "left"
    )


def top_leads(leads: DataFrame, selections: Selections, k: int = 20) -> DataFrame:
    """Return the top ``k`` leads in each selection."""
    return lead_reports.top_leads(select_leads(leads, selections), k, by=["selection"])
