"""Buyer-facing lead feeds: top leads, top no-shows, and the weekly class A table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from fairlead.operators.frames import union_all
from fairlead.products.files import PublishedFile
from fairlead.reports.leads import top_leads
from fairlead.storage import folders
from fairlead.storage.keyed_table import KeyedTable

FEED_SIZE = 15
FEED_COLUMNS = ("member_id", "composite_score", "lead_class", "life_moment", "no_show")

_CHANGES_SCHEMA = """
    member_id string, change string, old_order bigint, new_order bigint,
    old_score double, new_score double"""


def high_intent_feed(leads: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the top-ranked class A leads."""
    return top_leads(leads.filter("lead_class = 'A'").select(*FEED_COLUMNS), size)


def no_show_recovery(leads: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the top leads of any class who registered for a fair but never attended one."""
    return top_leads(leads.filter("no_show").select(*FEED_COLUMNS), size)


def feed_changes(old_leads: DataFrame, new_leads: DataFrame) -> DataFrame:
    """Diff two rankings, returning one row per member who is in class A in either.

    ``change`` is ``stayed``, ``entered``, ``demoted`` (still a lead) or ``withdrawn`` (no longer
    a lead).
    """

    def select_with_prefix(leads: DataFrame, prefix: str) -> DataFrame:
        return leads.selectExpr(
            "member_id",
            f"lead_class = 'A' AS {prefix}_in_feed",
            f"lead_order AS {prefix}_order",
            f"composite_score AS {prefix}_score",
        )

    change_type = expr("""CASE WHEN old_in_feed AND new_in_feed THEN 'stayed'
                WHEN new_in_feed THEN 'entered'
                WHEN new_order IS NOT NULL THEN 'demoted'
                ELSE 'withdrawn' END AS change""")
    return (
        select_with_prefix(old_leads, "old")
        .join(select_with_prefix(new_leads, "new"), "member_id", "full")
        .filter("old_in_feed OR new_in_feed")
        .select(
            "member_id", change_type, "old_order", "new_order", "old_score", "new_score"
        )
    )


class WeeklyFeed:
    """The table of class A leads that buyers subscribe to, with a weekly changelog."""

    def __init__(
        self, spark: SparkSession, folder: str, byte_order_mark: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._byte_order_mark = byte_order_mark
        self._table = KeyedTable(
            spark,
            folders.child(folder, "feed"),
            "member_id string, lead_order bigint, composite_score double",
            keys=["member_id"],
        )

    def start(self, leads: DataFrame, batch_date: date) -> None:
        """Publish the initial ranking, unless the feed already exists."""
        if self._table.last_batch() is None:
            self._table.replace(
                leads.filter("lead_class = 'A'"), batch_date.toordinal()
            )

    def advance(
        self, old_leads: DataFrame, new_leads: DataFrame, batch_date: date
    ) -> None:
        """Write the changelog and upsert the new ranking. Idempotent per ``batch_date``.

        Previous membership is read from the stored table, which is what buyers have, so all
        removals are applied and reported even after a skipped week. ``old_leads`` only supplies
        the previous rank and score of members entering the feed.
        """
        if self._table.has_applied(batch_date.toordinal()):
            return
        published = self.read()
        unpublished = old_leads.join(published, "member_id", "left_anti").select(
            *published.columns
        )
        baseline = union_all(
            [published.withColumn("lead_class", lit("A")), unpublished]
        )
        changes = feed_changes(baseline, new_leads)
        _changelog_file(batch_date).write(changes, self.folder, self._byte_order_mark)
        class_a_leads = new_leads.filter("lead_class = 'A'")
        updates = class_a_leads.join(published.select("member_id"), "member_id", "full")
        self._table.upsert(
            updates, batch_date.toordinal(), delete_if=isnull("lead_order")
        )

    def read(self) -> DataFrame:
        """Read the current class A leads."""
        return self._table.read()

    def changes(self, batch_date: date) -> DataFrame:
        """Read the changelog for ``batch_date``."""
        return _changelog_file(batch_date).read(self.spark, self.folder)


def _changelog_file(batch_date: date) -> PublishedFile:
    return PublishedFile(f"feed_changes_{batch_date.isoformat()}.csv", _CHANGES_SCHEMA)
