"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lead, lit
from pyspark.sql.types import StructType

from fairlead.functions.text import to_folder_name
from fairlead.operators.frames import literal_frame, union_all
from fairlead.operators.skew import lookup_join
from fairlead.storage import folders

_FULL = "full"
_CHANGES = "changes"


class _Commit(NamedTuple):
    batch: int
    kind: str
    folder: str


class KeyedTable:
    """A merge-on-read table with one row per key, updated by sequentially numbered batches.

    Each batch writes only its changed rows to its own folder, and readers take the latest row per
    key. A folder becomes visible once it is marked complete, so an interrupted write leaves the
    previous state readable. Writes are idempotent: replaying a committed batch is a no-op.

    After ``max_changes`` batches the table is compacted into a full snapshot, which bounds the
    number of row versions per key that readers must merge. Concurrent writers are not supported.

    Args:
        schema: The table schema as a DDL string.
        keys: The columns that uniquely identify a row. Null is a valid key value.
        split_by: A string column to partition by, so each value can be read separately. A batch
            that moves a row to another partition must also delete it from the old one.
        combine: Aggregates all rows for a key into one. If set, a batch may have several rows per
            key, which are merged with the stored row instead of replacing it. Deletes are then
            not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        split_by: str | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.keys = list(keys)
        self._stored_schema = f"{schema}, _deleted boolean"
        self._split_by = split_by
        self._combine = combine
        self._max_changes = max_changes
        self._own = folders.ManagedFolders(spark)

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, if any."""
        commits = self._current_commits()
        return commits[-1].batch if commits else None

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by distinct values of some key columns."""
        commits = self._current_commits()
        if not commits:
            return literal_frame(self.spark, [], self.schema)
        versions_df = self._versions(commits)
        if matching is not None:
            versions_df = lookup_join(
                versions_df, matching, matching.columns, "left_semi"
            )
        return self._reconciled(versions_df, len(commits))

    def read_split(self, value: str) -> DataFrame:
        """Read the current rows for one ``split_by`` value, scanning only that partition."""
        commits = self._current_commits()
        if not commits:
            return self.read()
        versions_df = self._versions(commits).filter(
            col("split") == to_folder_name(lit(value))
        )
        return self._reconciled(versions_df, len(commits))

    def upsert(
        self, changes_df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Upsert the rows, one per key, and delete the keys where ``delete_if`` is true."""
        commits = self._current_commits()
        if commits and batch_id <= commits[-1].batch:
            return
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        changes_df = changes_df.select(*self.columns, is_deleted.alias("_deleted"))
        if 0 < len(commits) <= self._max_changes:
            self._commit(changes_df, batch_id, _CHANGES)
        elif commits:
            latest_df = changes_df.withColumn("_batch", lit(batch_id))
            versions_df = union_all([self._versions(commits), latest_df])
            self.replace(self._reconciled(versions_df, len(commits) + 1), batch_id)
        else:
            self.replace(changes_df.filter("NOT _deleted"), batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table by committing ``df`` as a full snapshot."""
        previous_commits = self._current_commits()
        if previous_commits and batch_id <= previous_commits[-1].batch:
            return
        df = df.selectExpr(*self.columns, "false AS _deleted")
        folder = self._commit(df, batch_id, _FULL)
        # Retain the previous state for readers that started before this batch.
        self._own.remove_all_but(
            {folder, *(commit.folder for commit in previous_commits)}
        )

    def _commit(self, df: DataFrame, batch_id: int, kind: str) -> str:
        folder = folders.child(self.folder, f"{batch_id:012d}.{kind}")
        self._own.make(folder)
        df = df.to(StructType.fromDDL(self._stored_schema))
        if self._split_by:
            df = df.withColumn("split", to_folder_name(self._split_by))
            folders.write_parquet(df, folder, "split")
        else:
            folders.write_parquet(df, folder)
        return folder

    def _current_commits(self) -> list[_Commit]:
        """Return the latest full snapshot and the incremental commits that follow it."""
        commits: list[_Commit] = []
        for name in folders.list_complete_subfolders(self.spark, self.folder):
            batch_id, _, kind = name.partition(".")
            if kind == _FULL:
                commits.clear()
            commits.append(
                _Commit(int(batch_id), kind, folders.child(self.folder, name))
            )
        return commits

    def _versions(self, commits: list[_Commit]) -> DataFrame:
        read_schema = self._stored_schema + (", split string" if self._split_by else "")
        return union_all(
            self.spark.read.schema(read_schema)
            .parquet(folders.glob_escape(commit.folder))
            .withColumn("_batch", lit(commit.batch))
            for commit in commits
        )

    def _reconciled(self, versions_df: DataFrame, batch_count: int) -> DataFrame:
        if self._combine:
            return self._combine(versions_df.selectExpr(*self.columns))
        if batch_count > 1:
            key_window = Window.partitionBy(*self.keys).orderBy(
                "_batch", desc("_deleted")
            )
            next_batch_id = lead("_batch").over(key_window)
            versions_df = versions_df.withColumn("_successor", next_batch_id).filter(
                "_successor IS NULL"
            )
        return versions_df.filter("NOT _deleted").selectExpr(*self.columns)
