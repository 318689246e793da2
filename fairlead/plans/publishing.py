"""Jobs that publish files, feeds and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairlead.analytics.identity import shared_contact_groups
from fairlead.config import Settings
from fairlead.operators.frames import union_all
from fairlead.plans.defaults import EXPORTED_SELECTIONS, SETTINGS
from fairlead.plans.inputs import (
    SourceLike,
    load_classified_leads,
    resolve_output_folder,
    load_ranked_leads,
    load_scoring_tables,
)
from fairlead.products import allocation, audiences, feeds, files, sales_lists
from fairlead.products.fair_reports import publish_fair_reports
from fairlead.products.files import LEAD_FILE, SCORED_FILE
from fairlead.products.scoring_run import run_scoring
from fairlead.reports import dashboard
from fairlead.reports.leads import DISPLAY_COLUMNS
from fairlead.reports.selections import Selections
from fairlead.scoring.accounts import current_accounts
from fairlead.scoring.classes import lead_class
from fairlead.scoring.leads import rank_leads, rank_profiles, scored_profiles
from fairlead.sources.filters import filter_valid_member_keys
from fairlead.sources.readers import load_tables
from fairlead.sources.schemas import PROFILE_TABLES, SALES_TABLES, SCORING_TABLES
from fairlead.storage.folders import checkpoint, columnar_checkpoint


def lead_scoring_run(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Publish the scored profiles, the lead file and the dashboard; return the lead file.

    This is the weekly run. It writes scored_profiles.csv, leads.csv and dashboard.json, and logs
    coverage, score statistics, exclusions and the top five leads so that a bad load is caught early.
    """
    tables = load_tables(spark, source)
    folder = resolve_output_folder(spark, out)
    run_scoring(tables, settings, folder, byte_order_mark)
    return LEAD_FILE.read(spark, folder)


def scored_profiles_export(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Publish every scored profile for analysts, eligible or not, without contact data.

    Writes scored_profiles.csv in descending score order. Classes are assigned across all profiles,
    so a member's class here can differ from their class as a lead.
    """
    scored = scored_profiles(load_tables(spark, source, PROFILE_TABLES), settings)
    folder = resolve_output_folder(spark, out)
    SCORED_FILE.write(
        rank_profiles(scored, settings, SCORED_FILE.columns), folder, byte_order_mark
    )
    return SCORED_FILE.read(spark, folder)


def dashboard_report(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Publish the dashboard's JSON document and return it flattened to one row per metric.

    Writes dashboard.json. Each metric is keyed by section, item (such as a region) and measure,
    which makes two runs easy to compare.
    """
    tables = load_tables(spark, source, [*SCORING_TABLES, "campaigns"])
    profile_columns = [name for name in DISPLAY_COLUMNS if name != "lead_class"]
    scored = columnar_checkpoint(
        scored_profiles(tables, settings).select(*profile_columns, "eligible")
    )
    leads = scored.filter("eligible")
    leads = leads.withColumn("lead_class", lead_class(leads, settings.scoring))
    folder = resolve_output_folder(spark, out)
    dashboard.write_document(
        dashboard.build_document(tables, scored, leads, settings), folder
    )
    return dashboard.flatten_document(dashboard.read_document(spark, folder))


def selection_export(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    selections: Selections = EXPORTED_SELECTIONS,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Export each lead selection to a CSV file for its buyer and return the exported rows.

    File names contain the selected class, the selected region and the run date. An empty selection
    creates no file, and any file exported for it earlier that day is emptied.
    """
    leads = load_ranked_leads(spark, source, settings, files.SELECTION_FILE.columns)
    folder = resolve_output_folder(spark, out)
    run_date = settings.as_of.date()
    file_names = files.export_selections(
        leads, selections, run_date, folder, byte_order_mark
    )
    return files.read_exports(spark, folder, file_names)


def high_intent_feed(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Publish the lead file and return its top 15 class A leads.

    Reading the file back ensures that buyers see exactly what was published.
    """
    leads = load_ranked_leads(spark, source, settings, LEAD_FILE.columns)
    folder = resolve_output_folder(spark, out)
    LEAD_FILE.write(leads, folder, byte_order_mark)
    return feeds.high_intent_feed(LEAD_FILE.read(spark, folder))


def no_show_recovery(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the top 15 leads who registered for a fair but never attended one.

    These leads have shown interest but not yet converted. Classes are assigned across all leads,
    before filtering.
    """
    return feeds.no_show_recovery(
        load_classified_leads(spark, source, settings, feeds.FEED_COLUMNS)
    )


def sellable_leads(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Deduplicate leads by person, excluding anyone who unsubscribed on any of their accounts.

    Accounts that share an email or phone resolve to one person, whose highest-ranked lead is kept.
    """
    tables = load_scoring_tables(spark, source)
    leads = rank_leads(
        scored_profiles(tables, settings), settings, sales_lists.LEAD_COLUMNS
    )
    identity_groups = shared_contact_groups(current_accounts(tables["members"]))
    return sales_lists.sellable_leads(leads, identity_groups, tables["messages"])


def lead_allocation(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    byte_order_mark: bool = True,
) -> DataFrame:
    """Allocate class A leads to buyers based on their orders and write each buyer's list.

    Exclusive buyers are allocated first, round-robin. Deliveries are logged in the output folder
    for runs on later dates; a rerun overwrites that date's log. Shortfalls are written to
    unfilled_quota.csv.
    """
    tables = load_tables(spark, source, [*SCORING_TABLES, *SALES_TABLES])
    run_date = settings.as_of.date()
    store = allocation.DeliveryStore(spark, resolve_output_folder(spark, out))
    columns = [*allocation.LEAD_COLUMNS, "lead_class"]
    leads = rank_leads(scored_profiles(tables, settings), settings, columns)
    quotas = checkpoint(
        allocation.regional_quotas(tables["buyers"], tables["buyer_orders"], run_date)
    )
    past_deliveries = union_all(
        [
            filter_valid_member_keys(tables["lead_deliveries"]),
            store.recorded_before(run_date),
        ]
    )
    allocated_leads = checkpoint(
        allocation.allocate_leads(
            leads.filter("lead_class = 'A'"), quotas, past_deliveries
        )
    )
    store.publish(allocated_leads, quotas, settings.as_of, byte_order_mark)
    return allocated_leads


def coming_of_age(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    days: int = sales_lists.LOOK_AHEAD_DAYS,
) -> DataFrame:
    """Count the consenting minors who will soon become leads, by day and life moment.

    Used for sales planning. Only counts are returned, as these members may not be contacted yet.
    """
    scored = scored_profiles(
        load_scoring_tables(spark, source, unused=["messages"]), settings
    )
    return sales_lists.coming_of_age(scored, settings, days)


def fair_no_show_report(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Publish no-show counts by study level and the re-engageable members for each past fair.

    Output is partitioned by fair so that exhibitors do not see other fairs' data. Returns one row
    per fair and study level.
    """
    tables = load_scoring_tables(spark, source, unused=["dim_domain"])
    scored = scored_profiles(tables, settings)
    folder = resolve_output_folder(spark, out)
    return publish_fair_reports(
        tables["registrations"], scored, folder, byte_order_mark
    )


def segment_audiences(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Publish the life-moment audiences for partners, including each member's consent.

    Finance, housing and coaching audiences contain only members who opted in to that topic. Every
    row includes the consent flags and the time at which they were checked.
    """
    leads = load_classified_leads(spark, source, settings, audiences.AUDIENCE_COLUMNS)
    folder = resolve_output_folder(spark, out)
    audiences.write_audiences(
        audiences.segment_audiences(leads, settings.as_of), folder
    )
    return audiences.read_audiences(spark, folder)
