"""Lead reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    initcap,
    inline,
    lit,
    lpad,
    struct,
    when,
)

from fairlead.config import ScoreRules
from fairlead.functions.numbers import to_hundredths, mean_score
from fairlead.functions.text import NULL_STRINGS
from fairlead.operators.frames import count_with_zero_fill, literal_frame, union_all
from fairlead.operators.ranking import with_row_number, top_k
from fairlead.scoring.classes import CLASSES, lead_sort_order, class_sizes
from fairlead.scoring.segments import LIFE_MOMENTS, RECENCY_BUCKETS

FACETS = ("lead_class", "region", "level_label", "recency_bucket", "no_show")

DISPLAY_COLUMNS = (
    "member_id",
    "lead_class",
    "composite_score",
    "score_freshness",
    "score_intent",
    "score_completeness",
    "life_moment",
    "recency_bucket",
    "level_label",
    "field_interests",
    "city",
    "region",
    "estimated_age",
    "no_show",
    "event_registrations",
    "events_attended",
    "chatbot_sessions",
    "email_opened",
    "email_clicked",
    "acquisition_source",
)


def top_leads(leads: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` leads, overall or per group, with their ``position``."""
    return top_k(leads, k, lead_sort_order(), by)


def activation_summary(leads: DataFrame, rules: ScoreRules) -> DataFrame:
    """Compute the lead total, plus counts and shares by class, life moment and no-show.

    ``leads`` must contain all leads of a ranking, but does not need to be ranked.
    """
    counts = leads.agg(
        count("*").alias("total"),
        count_if("no_show").alias("no_shows"),
        *(
            count_if(col("life_moment") == moment).alias(moment)
            for moment in LIFE_MOMENTS
        ),
    )
    sections = {
        "total": {"all": col("total")},
        "class": class_sizes("total", rules),
        "life_moment": {moment: col(moment) for moment in LIFE_MOMENTS},
        "no_show": {"no_show": col("no_shows")},
    }
    row_structs = [
        struct(
            lit(section).alias("section"),
            lit(label).alias("label"),
            size.alias("leads"),
        )
        for section, sizes in sections.items()
        for label, size in sizes.items()
    ]
    return (
        counts.select(inline(array(*row_structs)), "total")
        .filter("section != 'life_moment' OR leads > 0")
        .selectExpr("section", "label", "leads", "try_divide(leads, total) AS share")
    )


def segment_distribution(leads: DataFrame) -> DataFrame:
    """Compute the count and share of each observed life moment, largest first."""
    counts = leads.groupBy("life_moment").agg(count("*").alias("leads"))
    ranked = top_k(counts, len(LIFE_MOMENTS), [desc("leads"), "life_moment"])
    return ranked.withColumn(
        "share", col("leads") / F.sum("leads").over(Window.partitionBy())
    )


def recency_distribution(leads: DataFrame) -> DataFrame:
    """Count leads per recency bucket, zero-filled. Leads without a bucket are excluded."""
    buckets = literal_frame(
        leads.sparkSession,
        enumerate(RECENCY_BUCKETS, 1),
        "position int, recency_bucket string",
    )
    counts = count_with_zero_fill(leads, buckets.select("recency_bucket"), "leads")
    return counts.join(buckets, "recency_bucket").select(
        "position", "recency_bucket", "leads"
    )


def region_scores(
    leads: DataFrame, k: int = 10, min_leads: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean scores for the top ``k`` regions by lead count, with at least ``min_leads``."""
    region_stats = (
        leads.filter("region IS NOT NULL")
        .groupBy(*by, "region")
        .agg(
            count("*").alias("leads"), mean_score("composite_score").alias("mean_score")
        )
        .filter(col("leads") >= min_leads)
    )
    return top_k(region_stats, k, [desc("leads"), "region"], by)


def facet_values(leads: DataFrame) -> DataFrame:
    """Return the options for each dashboard filter, with their ``position`` in its list."""
    observed_values = (
        leads.select("region", "level_label", "life_moment")
        .toDF("regions", "levels", "life_moments")
        .unpivot([], None, "facet", "value")
        .filter("value NOT IN ('', 'nan')")
        .distinct()
    )
    static_values = [
        (facet, value, position)
        for facet, values in {
            "classes": CLASSES,
            "recency_buckets": RECENCY_BUCKETS,
        }.items()
        for position, value in enumerate(values, 1)
    ]
    ranked_values = with_row_number(observed_values, ["value"], by=["facet"])
    return union_all(
        [
            ranked_values.selectExpr("facet", "value", "int(position) AS position"),
            literal_frame(
                leads.sparkSession,
                static_values,
                "facet string, value string, position int",
            ),
        ]
    )


def facet_cube(leads: DataFrame) -> DataFrame:
    """Compute KPIs for every observed combination of the five facets.

    ``facets`` is a bitmask with a ``1`` for each grouped facet. Leads are pre-aggregated at the
    finest grain, so only the aggregated rows are expanded into the 32 grouping sets.
    """
    pre_aggregated = leads.groupBy(*FACETS).agg(
        count("*").alias("size"),
        count_if(col("lead_class") == "A").alias("in_class_a"),
        count_if("no_show").alias("absent"),
        F.sum(to_hundredths("composite_score")).alias("score_sum"),
    )
    facet_mask = F.bin(2 ** len(FACETS) - 1 - grouping_id())
    return (
        pre_aggregated.cube(*FACETS)
        .agg(
            lpad(facet_mask, len(FACETS), "0").alias("facets"),
            F.sum("size").alias("leads"),
            F.sum("in_class_a").alias("class_a"),
            F.sum("absent").alias("no_shows"),
            (F.sum("score_sum") / (F.sum("size") * 100)).alias("mean_score"),
        )
        .filter("leads > 0")
        .select("facets", *FACETS, "leads", "class_a", "no_shows", "mean_score")
    )


def display_records(leads: DataFrame) -> DataFrame:
    """Format the dashboard's display columns as strings, with '' for missing values."""
    formatted_cols = {}
    for name, dtype in leads.select(*DISPLAY_COLUMNS).dtypes:
        text = col(name).cast("string")
        if dtype == "boolean":
            text = initcap(text)
        elif dtype == "string":
            text = when(~text.isin(*NULL_STRINGS), text)
        formatted_cols[name] = coalesce(text, lit(""))
    return leads.withColumns(formatted_cols)
