"""Split source tables into batches and track which rows a store has already processed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, unix_date, when

from fairlead.functions.times import instant
from fairlead.operators.frames import row_hash, stack, union_all
from fairlead.operators.skew import lookup_join
from fairlead.session import run_concurrently
from fairlead.sources.readers import Tables
from fairlead.storage import folders

_LEDGER_SCHEMA = "table_name string, load_day int, fingerprint bigint, batch int"


class Batch(NamedTuple):
    """Rows from a single load period, to be merged under one batch number."""

    number: int
    period: int
    tables: Tables


class Backlog(NamedTuple):
    """Pending batches, and their combined rows tagged with a ``batch`` number column."""

    batches: list[Batch]
    tables: Tables


def build_load_period_filters(boundaries: Sequence[datetime]) -> dict[int, Column]:
    """Build a ``loaded_at`` filter for each load period that supports predicate pushdown.

    Periods are numbered from 1, and each boundary is an exclusive upper bound. The last period
    covers all remaining rows, including those with a null ``loaded_at``.
    """
    loaded_at = col("loaded_at")
    period_filters = []
    lower_bound_filter = lit(True)
    for boundary in sorted(boundaries):
        period_filters.append(lower_bound_filter & (loaded_at < instant(boundary)))
        lower_bound_filter = loaded_at >= instant(boundary)
    return dict(
        enumerate([*period_filters, lower_bound_filter | loaded_at.isNull()], 1)
    )


class LoadLedger:
    """Tracks the load day and fingerprint of every source row in each of a store's batches.

    A watermark would miss late-arriving rows with an old or null load time. The ledger detects
    them by comparing row counts per load day, then comparing rows only for the days that differ.
    Sources are assumed to be append-only; in-place updates are not detected.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def next_batches(
        self, tables: Tables, boundaries: Sequence[datetime], last_applied: int | None
    ) -> Backlog:
        """Record and return rows not merged as of ``last_applied``, one batch per load period."""
        period_filters = build_load_period_filters(boundaries)
        if last_applied:
            applied_entries = self._covered(last_applied)
            unprocessed = run_concurrently(
                self.spark,
                lambda name: _find_unprocessed_rows(
                    tables[name], name, applied_entries
                ),
                tables,
            )
            tables = dict(zip(tables, unprocessed))
            load_times = union_all(df.select("loaded_at") for df in unprocessed)
            period_filters = {
                period: predicate
                for period, predicate in period_filters.items()
                if not load_times.filter(predicate).isEmpty()
            }
        batches = [
            Batch(
                batch_number,
                period,
                {name: df.filter(predicate) for name, df in tables.items()},
            )
            for batch_number, (period, predicate) in enumerate(
                period_filters.items(), (last_applied or 0) + 1
            )
        ]
        if not batches:
            return Backlog([], {})
        batch_number = coalesce(
            *(when(period_filters[batch.period], batch.number) for batch in batches)
        )
        entries = {
            name: df.select(_load_day(), _fingerprint(df), batch_number.alias("batch"))
            for name, df in tables.items()
        }
        folders.write_parquet(
            stack(entries, "table_name"), self._page(batches[0].number)
        )
        tagged_tables = {
            name: df.withColumn("batch", batch_number) for name, df in tables.items()
        }
        return Backlog(batches, tagged_tables)

    def _covered(self, last_applied: int) -> DataFrame:
        """Read the ledger entries for applied batches.

        A later ledger segment supersedes any overlapping batches planned by an interrupted run.
        """
        start_batches = [
            int(name)
            for name in folders.list_complete_subfolders(self.spark, self.folder)
        ]
        start_batches = [start for start in start_batches if start <= last_applied]
        if not start_batches:
            raise FileNotFoundError(
                f"{self.folder} doesn't say which rows the store has merged"
            )
        return union_all(
            self.spark.read.schema(_LEDGER_SCHEMA)
            .parquet(folders.glob_escape(self._page(start)))
            .filter(col("batch") < end)
            for start, end in zip(start_batches, [*start_batches[1:], last_applied + 1])
        )

    def _page(self, first_batch: int) -> str:
        return folders.child(self.folder, f"{first_batch:012d}")


def _load_day() -> Column:
    """Return ``loaded_at`` as days since the epoch, with an out-of-range sentinel for nulls."""
    return coalesce(unix_date(to_date("loaded_at")), lit(-(2**31))).alias("load_day")


def _fingerprint(df: DataFrame) -> Column:
    return row_hash(df).alias("fingerprint")


def _find_unprocessed_rows(
    df: DataFrame, table: str, applied_entries: DataFrame
) -> DataFrame:
    """Return rows missing from the ledger, including duplicates beyond the recorded count."""
    applied_entries = applied_entries.filter(col("table_name") == table)
    fingerprinted = df.select("*", _load_day(), _fingerprint(df))
    source_counts, ledger_counts = (
        side.groupBy("load_day").count() for side in (fingerprinted, applied_entries)
    )
    changed_days = folders.checkpoint(
        source_counts.subtract(ledger_counts).select("load_day")
    )
    fingerprinted, applied_entries = (
        lookup_join(side, changed_days, ["load_day"])
        for side in (fingerprinted, applied_entries)
    )
    new_fingerprints = fingerprinted.select("fingerprint").exceptAll(
        applied_entries.select("fingerprint")
    )
    return folders.checkpoint(
        new_fingerprints.join(fingerprinted.distinct(), "fingerprint").select(
            *df.columns
        )
    )
