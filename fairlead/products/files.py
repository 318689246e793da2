"""Published CSV files. Each has a fixed schema that excludes contact data."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from fairlead.operators.frames import literal_frame, stack
from fairlead.reports.selections import Selection, Selections, select_leads
from fairlead.session import run_concurrently
from fairlead.sources.csv_files import read_csv, write_csv
from fairlead.storage import folders


@dataclass(frozen=True)
class PublishedFile:
    """A UTF-8 CSV output with a header row, defined by its file name and DDL schema."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return [column.split()[0] for column in self.schema.split(",")]

    def write(self, df: DataFrame, folder: str, byte_order_mark: bool = False) -> None:
        """Overwrite the file with ``df``, preserving row order."""
        path = folders.child(folder, self.name)
        write_csv(df.selectExpr(*self.columns), path, byte_order_mark=byte_order_mark)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the file with its schema, matching columns by name. Empty strings become null."""
        return read_csv(spark, folders.child(folder, self.name), self.schema)


SCORED_FILE = PublishedFile(
    "scored_profiles.csv",
    """member_id string, event_registrations bigint, events_attended bigint,
    last_registration_at timestamp_ntz, seasons string, field_interests string,
    channel_interests string, city string, no_show boolean, created_at timestamp_ntz,
    gender string, acquisition_source string, profile string, domain string, track string,
    region string, department string, country string, consent boolean, optin_publisher string,
    optin_finance boolean, optin_housing boolean, optin_coaching boolean, status string,
    emails_received bigint, email_opened boolean, email_clicked boolean,
    last_sent_at timestamp_ntz, chatbot_sessions bigint, last_chat_at timestamp_ntz,
    last_interaction_at timestamp_ntz, level string, level_label string, score_freshness double,
    score_intent double, score_completeness double, composite_score double, lead_class string""",
)

LEAD_FILE = PublishedFile(
    "leads.csv",
    """member_id string, lead_class string, composite_score double, score_freshness double,
    score_intent double, score_completeness double, life_moment string, recency_bucket string,
    level_label string, field_interests string, city string, region string,
    acquisition_source string, estimated_age bigint, no_show boolean, event_registrations bigint,
    events_attended bigint, chatbot_sessions bigint, email_opened boolean, email_clicked boolean""",
)

SELECTION_FILE = PublishedFile(
    "selection.csv",
    """member_id string, lead_class string, composite_score double, score_freshness double,
    score_intent double, score_completeness double, region string, level_label string,
    recency_bucket string, no_show boolean, life_moment string""",
)


def export_name(selection: Selection, export_date: date) -> str:
    """Build the buyer-facing export name from the class and region (if set) and the date."""
    facets = "_".join(
        facet for facet in (selection.lead_class, selection.region) if facet
    )
    return f"leads_{facets or 'all'}_{export_date.isoformat()}"


def selection_file(name: str) -> PublishedFile:
    """Return the file for an export. The name is URL-encoded because regions are free text."""
    return replace(SELECTION_FILE, name=quote(name, safe="'") + ".csv")


def export_selections(
    leads: DataFrame,
    selections: Selections,
    export_date: date,
    folder: str,
    byte_order_mark: bool = False,
) -> list[str]:
    """Write each non-empty selection to its own file and return the export names.

    If a previously exported selection is now empty, its file is overwritten with just the header
    so that it no longer lists members who may have withdrawn.

    Raises:
        ValueError: If two selections would get the same name.
    """
    exports = {
        export_name(selection, export_date): selection
        for selection in selections.values()
    }
    if len(exports) < len(selections):
        raise ValueError("selections exported together must differ in class or region")
    non_empty = select_leads(leads, exports).select("selection").distinct().collect()
    names = sorted(row.selection for row in non_empty)

    def write_export(name: str) -> None:
        file = selection_file(name)
        if name in names or folders.is_managed_output(
            leads.sparkSession, folders.child(folder, file.name)
        ):
            file.write(leads.filter(exports[name].condition()), folder, byte_order_mark)

    run_concurrently(leads.sparkSession, write_export, exports)
    return names


def read_exports(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Read and union the named exports, with ``export_name`` as the first column."""
    if not names:
        return literal_frame(spark, [], f"export_name string, {SELECTION_FILE.schema}")
    dfs = run_concurrently(
        spark, lambda name: selection_file(name).read(spark, folder), names
    )
    return stack(dict(zip(names, dfs)), "export_name")
