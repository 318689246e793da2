"""Maintain working copies of the source tables and purge members with closed accounts from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairlead.config import ContactRules
from fairlead.functions.text import clean_key, strip
from fairlead.operators.frames import literal_frame
from fairlead.operators.skew import lookup_join
from fairlead.scoring.accounts import current_accounts
from fairlead.session import run_concurrently
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import KEYED_TABLES, SCHEMAS
from fairlead.storage import folders
from fairlead.storage.keyed_table import KeyedTable

_PURGE_STATS_SCHEMA = """
    table_name string, rows_before bigint, rows_deleted bigint, members_deleted bigint,
    rows_after bigint"""


class WorkingCopies:
    """Parquet copies of the four keyed tables, with a log of the keys erased from them.

    Each copy is its source table minus the rows for any logged key. A purge logs its keys first,
    then rewrites each copy from the source, since tombstones would leave the data on disk. As a
    result, new source rows are picked up, erased rows never reappear, each table is written once,
    and an interrupted purge leaves no staging copy. Copies with no added or deleted rows are not
    rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tables_folder = folders.child(folder, "working_copies")
        self._erased = KeyedTable(
            spark,
            folders.child(folder, "erased_keys"),
            "member_key string, purge_id string",
            keys=["member_key"],
        )

    def read(self, table: str) -> DataFrame:
        """Read the current working copy of a table.

        Raises:
            FileNotFoundError: If the copy is missing or a purge was interrupted while writing it.
        """
        location = self._location(table)
        if not folders.is_complete(self.spark, location):
            raise FileNotFoundError(
                f"{location} is not a whole copy; run the purge to its end"
            )
        return self.spark.read.schema(SCHEMAS[table].ddl).parquet(
            folders.glob_escape(location)
        )

    def erased_keys(self) -> DataFrame:
        """Return every erased ``member_key`` with the ``purge_id`` that erased it."""
        return self._erased.read()

    def purge_closed_accounts(
        self, sources: Tables, purge_id: str, rules: ContactRules
    ) -> DataFrame:
        """Erase members whose current account version is closed, and return per-table counts.

        Args:
            purge_id: Identifies the purge in the erasure log. Reuse it to resume an interrupted run.
        """
        accounts = current_accounts(sources["members"])
        closed_keys = accounts.filter(strip("status") == rules.closed_status).select(
            col("member_id").alias("member_key"), lit(purge_id).alias("purge_id")
        )
        newly_closed_keys = closed_keys.join(
            self.erased_keys(), "member_key", "left_anti"
        )
        self._erased.upsert(newly_closed_keys, (self._erased.last_batch() or 0) + 1)

        is_current_purge = (col("purge_id") == purge_id).alias("erased_now")
        erased_keys = folders.checkpoint(
            self.erased_keys().select("member_key", is_current_purge)
        )
        table_stats = run_concurrently(
            self.spark,
            lambda table: self._refresh(table, sources[table], erased_keys),
            KEYED_TABLES,
        )
        return literal_frame(self.spark, table_stats, _PURGE_STATS_SCHEMA)

    def _refresh(self, table: str, source: DataFrame, erased_keys: DataFrame) -> tuple:
        flagged_rows = _with_erasure_flag(source, erased_keys)
        retained_count, deleted_count, deleted_member_count = flagged_rows.selectExpr(
            "count_if(erased_now IS NULL)",
            "count_if(erased_now)",
            "count(DISTINCT IF(erased_now, member_key, NULL))",
        ).first()
        if not self._is_current(table, retained_count, erased_keys):
            retained_rows = flagged_rows.filter("erased_now IS NULL").select(
                *source.columns
            )
            folders.write_parquet(retained_rows, self._location(table))
        return (
            table,
            retained_count + deleted_count,
            deleted_count,
            deleted_member_count,
            self.read(table).count(),
        )

    def _is_current(
        self, table: str, expected_count: int, erased_keys: DataFrame
    ) -> bool:
        if not folders.is_complete(self.spark, self._location(table)):
            return False
        stored_rows = _with_erasure_flag(self.read(table), erased_keys)
        return stored_rows.selectExpr("count(*)", "count(erased_now)").first() == (
            expected_count,
            0,
        )

    def _location(self, table: str) -> str:
        return folders.child(self.tables_folder, f"{table}.parquet")


def _with_erasure_flag(df: DataFrame, erased_keys: DataFrame) -> DataFrame:
    """Add ``erased_now``: true if erased by this purge, false if by an earlier one, else null."""
    keyed_rows = df.withColumn("member_key", clean_key("member_id"))
    return lookup_join(keyed_rows, erased_keys, ["member_key"], "left")
