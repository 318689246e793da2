"""Batch job that builds scored profiles, the lead file and dashboard from nine source tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from fairlead.config import Settings
from fairlead.products.files import LEAD_FILE, SCORED_FILE
from fairlead.reports import dashboard, population
from fairlead.reports.leads import activation_summary, top_leads
from fairlead.scoring.classes import lead_sort_order, lead_class
from fairlead.scoring.leads import scored_profiles
from fairlead.scoring.scores import SCORES
from fairlead.session import run_concurrently
from fairlead.sources.filters import apply_source_filters
from fairlead.sources.readers import Tables
from fairlead.storage import folders

log = logging.getLogger(__name__)

TOP_LEADS_SHOWN = 5


def run_scoring(
    tables: Tables, settings: Settings, folder: str, byte_order_mark: bool = False
) -> dict[str, list[Row]]:
    """Score, classify and publish profiles. A rerun overwrites all three outputs.

    Profiles are built once and checkpointed in columnar format. All outputs and reports read from
    the checkpoint, so they stay consistent even if executors are lost. Classification needs no
    sort; each file is sorted at write time.

    Args:
        byte_order_mark: Prefix the CSV files with a BOM so that spreadsheets detect UTF-8.

    Returns:
        The run's summary reports keyed by name, which are also logged.

    Raises:
        FileExistsError: If an output path holds unrelated data. Checked before any processing.
    """
    spark = tables["members"].sparkSession
    for file_name in (SCORED_FILE.name, LEAD_FILE.name, dashboard.DOCUMENT_FILE_NAME):
        folders.claim(spark, folders.child(folder, file_name))

    columns = {*SCORED_FILE.columns, *LEAD_FILE.columns, "adult", "active", "eligible"}
    profiles = scored_profiles(apply_source_filters(tables, settings.season), settings)
    checkpoint = folders.columnar_checkpoint(
        profiles.selectExpr(*sorted(columns - {"lead_class"}))
    )
    scored, leads = run_concurrently(
        spark,
        lambda df: df.withColumn("lead_class", lead_class(df, settings.scoring)),
        [checkpoint, checkpoint.filter("eligible")],
    )

    def publish_dashboard() -> None:
        dashboard.write_document(
            dashboard.build_document(tables, scored, leads, settings), folder
        )

    reports = _build_run_reports(scored, leads, settings)
    actions = [
        *(report.collect for report in reports.values()),
        lambda: SCORED_FILE.write(
            scored.orderBy(*lead_sort_order()), folder, byte_order_mark
        ),
        lambda: LEAD_FILE.write(
            leads.orderBy(*lead_sort_order()), folder, byte_order_mark
        ),
        publish_dashboard,
    ]
    results = dict(
        zip(reports, run_concurrently(spark, lambda action: action(), actions))
    )
    for name, rows in results.items():
        log.info("%s: %s", name, [row.asDict() for row in rows])
    return results


def _build_run_reports(
    scored: DataFrame, leads: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Build the run's summary reports, each with at most ten rows."""
    lead_scores = leads.select("member_id", "lead_class", *SCORES, "life_moment")
    return {
        "coverage": population.profile_coverage(scored),
        "score summary": population.score_summary(scored),
        "class distribution": population.class_distribution(scored, settings.scoring),
        "compliance funnel": population.compliance_funnel(scored),
        "activation summary": activation_summary(leads, settings.scoring),
        "best leads": top_leads(lead_scores, TOP_LEADS_SHOWN),
    }
