"""Post-fair reports on no-shows and re-engagement candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairlead.analytics.fairs import filter_held_fairs, build_fair_visits
from fairlead.functions.text import to_folder_name
from fairlead.session import run_concurrently, shuffle_partitions
from fairlead.sources.csv_files import write_csv
from fairlead.storage import folders


def classify_visits(registrations: DataFrame, scored: DataFrame) -> DataFrame:
    """Return one row per member and fair, with the study level and a ``reengageable`` flag.

    A no-show is re-engageable if they are eligible for contact and have opened, clicked or chatted.
    A member has one visit per fair, so the join key is not skewed.
    """
    members = scored.selectExpr(
        "member_id",
        "level_label",
        "eligible AND (email_opened OR email_clicked OR chatbot_sessions > 0) AS responsive",
    )
    return (
        build_fair_visits(registrations)
        .join(members, "member_id")
        .withColumn("reengageable", expr("responsive AND NOT attended"))
        .drop("responsive")
    )


def no_show_report(visits: DataFrame) -> DataFrame:
    """Count registrants, no-shows and re-engageable no-shows per fair and study level."""
    return visits.groupBy("event_code", "level_label").agg(
        expr("count(*) AS registrants"),
        expr("count_if(NOT attended) AS no_shows"),
        expr("count_if(reengageable) AS reengageable"),
    )


def publish_fair_reports(
    registrations: DataFrame,
    scored: DataFrame,
    folder: str,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Write the report and re-engageable member ids, partitioned by fair, and return the report."""
    visits = filter_held_fairs(
        folders.checkpoint(classify_visits(registrations, scored))
    )
    report = folders.checkpoint(no_show_report(visits))
    outputs = {
        "no_show_report": report,
        "reengageable_members": visits.filter("reengageable").select(
            "event_code", "member_id"
        ),
    }
    num_partitions = shuffle_partitions(visits.sparkSession)

    def write_output(name: str) -> None:
        df = outputs[name]
        # Range partitioning keeps a small fair in one file and splits a large one across tasks.
        repartitioned = df.repartitionByRange(num_partitions, *df.columns[:2])
        output_df = repartitioned.withColumn("fair", to_folder_name("event_code"))
        write_csv(output_df, folders.child(folder, name), ["fair"], byte_order_mark)

    run_concurrently(visits.sparkSession, write_output, outputs)
    return report
