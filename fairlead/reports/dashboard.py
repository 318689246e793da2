"""Dashboard data: ten report sections in one JSON document.

Every section is an aggregate or a top-k list. The full set of leads is in the lead file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    when,
)

from fairlead.config import Settings
from fairlead.operators.frames import stack
from fairlead.reports import activity, population
from fairlead.reports import leads as lead_reports
from fairlead.reports.leads import DISPLAY_COLUMNS
from fairlead.scoring.classes import CLASSES
from fairlead.sources.readers import Tables
from fairlead.storage import folders

DOCUMENT_FILE_NAME = "dashboard.json"
TOP_LEADS_LIMIT = 20
FILTERS = ("regions", "life_moments", "recency_buckets", "classes", "levels")

DOCUMENT_SCHEMA = f"""
    kpis struct<total_leads: bigint, class_a: bigint, class_b: bigint, class_c: bigint,
                median_score: double, total_scored: bigint, no_show_leads: bigint>,
    abc_distribution map<string, bigint>,
    life_moments map<string, bigint>,
    region_scores array<struct<region: string, leads: bigint, mean_score: double>>,
    recency_buckets map<string, bigint>,
    noshow_by_level
        array<struct<level: string, total: bigint, no_shows: bigint, no_show_rate: double>>,
    crm_campaigns array<struct<service: string, sent: bigint, click_rate: double>>,
    chatbot_weekly array<struct<week: string, sessions: bigint, ended: bigint>>,
    top_leads array<struct<{", ".join(f"{name}: string" for name in DISPLAY_COLUMNS)}>>,
    filter_options struct<{", ".join(f"{name}: array<string>" for name in FILTERS)}>"""

# Map-typed sections (label to count): section name -> measure name.
_COUNT_SECTIONS = {
    "abc_distribution": "members",
    "life_moments": "leads",
    "recency_buckets": "leads",
}

# Array-of-struct sections: section name -> (key field, measure fields).
_LIST_SECTIONS = {
    "region_scores": ("region", ["leads", "mean_score"]),
    "noshow_by_level": ("level", ["total", "no_shows", "no_show_rate"]),
    "crm_campaigns": ("service", ["sent", "click_rate"]),
    "chatbot_weekly": ("week", ["sessions", "ended"]),
    "top_leads": ("member_id", ["composite_score"]),
}


def build_document(
    tables: Tables, scored: DataFrame, leads: DataFrame, settings: Settings
) -> DataFrame:
    """Build a single-row DataFrame with a column for each of the ten sections.

    Args:
        scored: All scored profiles.
        leads: The leads with their class and the other display columns, in any order.
    """
    top_leads = lead_reports.top_leads(leads.select(*DISPLAY_COLUMNS), TOP_LEADS_LIMIT)
    kpis = population.global_kpis(scored, settings.scoring)
    click_rates = activity.campaign_click_rate(tables["campaigns"], settings.season)
    sections = {
        "kpis": kpis.select(struct("*")).scalar(),
        "life_moments": _as_map(lead_reports.segment_distribution(leads).drop("share")),
        "region_scores": _as_list(lead_reports.region_scores(leads)),
        "recency_buckets": _as_map(lead_reports.recency_distribution(leads)),
        "noshow_by_level": _as_list(activity.noshow_by_level(tables["registrations"])),
        "crm_campaigns": _as_list(click_rates),
        "chatbot_weekly": _as_list(activity.weekly_chats(tables["chats"])),
        "top_leads": _as_list(lead_reports.display_records(top_leads)),
        "filter_options": _filter_options(lead_reports.facet_values(leads)),
    }
    class_counts = map_from_arrays(
        lit(list(CLASSES)), array(*(f"kpis.class_{name.lower()}" for name in CLASSES))
    )
    return (
        leads.sparkSession.range(0, 1, numPartitions=1)
        .withColumns(sections)
        .select("kpis", class_counts.alias("abc_distribution"), *list(sections)[1:])
    )


def write_document(document: DataFrame, folder: str) -> None:
    """Write the document as a single line of JSON, including null fields."""
    path = folders.claim(
        document.sparkSession, folders.child(folder, DOCUMENT_FILE_NAME)
    )
    document.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_document(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published document as a single row with ``DOCUMENT_SCHEMA``."""
    path = folders.glob_escape(folders.child(folder, DOCUMENT_FILE_NAME))
    return spark.read.json(path, schema=DOCUMENT_SCHEMA, mode="FAILFAST")


def flatten_document(document: DataFrame) -> DataFrame:
    """Flatten the document to long format: ``section``, ``item``, ``measure`` and ``value``."""
    kpis = document.select("kpis.*")
    sections = {"kpis": _unpivot_measures(kpis, lit(""), kpis.columns)}
    for name, measure in _COUNT_SECTIONS.items():
        counts = document.select(explode(name).alias("label", measure))
        sections[name] = _unpivot_measures(counts, col("label"), [measure])
    for name, (key, measures) in _LIST_SECTIONS.items():
        sections[name] = _unpivot_measures(
            document.select(inline(name)), col(key), measures
        )
    sections["filter_options"] = (
        document.select("filter_options.*")
        .unpivot([], None, "measure", "items")
        .select("measure", posexplode("items").alias("index", "item"))
        .selectExpr("item", "measure", "double(index + 1) AS value")
    )
    return stack(sections, "section")


def _unpivot_measures(df: DataFrame, key: Column, measures: list[str]) -> DataFrame:
    measure_cols = [col(name).cast("double").alias(name) for name in measures]
    return df.select(key.alias("item"), *measure_cols).unpivot(
        "item", None, "measure", "value"
    )


def _collect_ordered_list(entry: Column, condition: Column) -> Column:
    indexed_entry = when(condition, struct("position", entry.alias("entry")))
    return sort_array(collect_list(indexed_entry)).getField("entry")


def _as_list(report: DataFrame) -> Column:
    record = struct(*report.drop("position").columns)
    return report.agg(_collect_ordered_list(record, lit(True))).scalar()


def _as_map(report: DataFrame) -> Column:
    return map_from_entries(_as_list(report))


def _filter_options(facet_values: DataFrame) -> Column:
    options = [
        _collect_ordered_list(col("value"), col("facet") == f).alias(f) for f in FILTERS
    ]
    return facet_values.agg(struct(*options)).scalar()
