"""Incrementally merged tables of accounts, messages and per-member totals.

Each merge reduces its batch to one row per key, looks up only those keys and upserts only the ones
that change. A replayed batch is ignored, and an interruption leaves the previous table readable.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from fairlead.config import Settings
from fairlead.functions.text import parse_flag, has_key
from fairlead.maintenance.batches import Backlog, Batch, LoadLedger
from fairlead.scoring.accounts import ACCOUNT_TYPE, account_versions, unpack_account
from fairlead.scoring.leads import score_profiles
from fairlead.scoring.profiles import finalize_profiles, join_member_tables
from fairlead.scoring.totals import (
    activity_totals_schema,
    merge_totals,
    aggregate_activity,
)
from fairlead.sources.filters import with_member_key
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import MESSAGE_ENGAGEMENT_COLUMNS
from fairlead.storage import folders
from fairlead.storage.keyed_table import KeyedTable

MESSAGE_FACTS = ("member_id", "journey_id", "season", "sent_at")


class Store(ABC):
    """A keyed table that can be updated incrementally from full source tables."""

    def __init__(self, table: KeyedTable) -> None:
        self._table = table
        self._ledger = LoadLedger(table.spark, f"{table.folder}_ledger")

    def catch_up(self, sources: Tables, boundaries: Sequence[datetime]) -> None:
        """Merge all unprocessed rows, one batch per load period."""
        backlog = self._ledger.next_batches(
            sources, boundaries, self._table.last_batch()
        )
        if backlog.batches:
            for batch in self._prepare(backlog):
                self._apply(batch)

    def _prepare(self, backlog: Backlog) -> list[Batch]:
        """Return the batches to apply. Override for work that is cheaper once per backlog."""
        return backlog.batches

    @abstractmethod
    def _apply(self, batch: Batch) -> None:
        """Merge one batch."""


class AccountStore(Store):
    """Stores each account's top-ranked version. Late-arriving older versions never overwrite it.

    The ``winners`` column holds every version that ranked first at the end of some load period,
    so the result does not depend on the order in which periods are merged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.unkeyed_folder = folders.child(folder, "accounts_without_key")
        schema = f"member_id string, winners array<struct<period: int, account: {ACCOUNT_TYPE}>>"
        table_path = folders.child(folder, "accounts")
        super().__init__(KeyedTable(spark, table_path, schema, keys=["member_id"]))

    def merge(
        self, members: DataFrame, batch_id: int, period: int | None = None
    ) -> None:
        """Upsert a batch of member rows, quarantining those without a key.

        Args:
            period: The load period of the rows. Defaults to the batch id.
        """
        if self._table.has_applied(batch_id):
            return
        _quarantine_rows(
            members.filter(~has_key("member_id")), self.unkeyed_folder, batch_id
        )
        incoming = folders.checkpoint(merge_totals(account_versions(members)))
        stored = self._table.read(matching=incoming.select("member_id"))
        candidate = struct(lit(period or batch_id).alias("period"), "account")
        versions = sort_array(
            array_append(coalesce("stored.winners", array()), candidate)
        )
        outranks_earlier = (
            "forall(slice(versions, 1, at), old -> version.account < old.account)"
        )
        changes = (
            _join_stored_rows(incoming, stored, "member_id")
            .withColumn("versions", versions)
            .withColumn(
                "winners",
                expr(f"filter(versions, (version, at) -> {outranks_earlier})"),
            )
            .filter("NOT winners <=> stored.winners")
        )
        self._table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the current accounts, each with its first load period as ``first_batch``.

        ``consent_withdrawn`` flags accounts without consent that had it at the end of some period.
        """
        accounts = self._table.read().selectExpr(
            "member_id",
            "element_at(winners, -1).account AS account",
            "winners[0].period AS first_batch",
            "array_contains(winners.account.consents, true) AS ever_consented",
        )
        withdrawn = expr("ever_consented AND NOT consent")
        accounts = unpack_account(accounts).withColumn("consent_withdrawn", withdrawn)
        return accounts.drop("ever_consented")

    def _apply(self, batch: Batch) -> None:
        self.merge(batch.tables["members"], batch.number, batch.period)


def merge_message_rows(
    messages: DataFrame, columns: tuple[str, ...] = MESSAGE_FACTS
) -> DataFrame:
    """Deduplicate by message id, taking each column's minimum and OR-ing the engagement flags."""
    return (
        with_member_key(messages.filter("message_id IS NOT NULL"))
        .groupBy("message_id")
        .agg(
            *(F.min(name).alias(name) for name in columns),
            *(
                bool_or(parse_flag(name)).alias(name)
                for name in MESSAGE_ENGAGEMENT_COLUMNS
            ),
            count("*").alias("source_rows"),
        )
    )


class MessageStore(Store):
    """Stores one row per message across redeliveries and revisions, partitioned by season."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.unkeyed_folder = folders.child(folder, "messages_without_id")
        table = KeyedTable(
            spark,
            folders.child(folder, "messages"),
            """message_id string, member_id string, journey_id bigint, season string,
            sent_at timestamp_ntz, opened boolean, clicked boolean, unsubscribed boolean,
            source_rows bigint""",
            keys=["message_id"],
            split_by="season",
        )
        super().__init__(table)

    def merge(
        self, messages: DataFrame, batch_id: int, unkeyed: DataFrame | None = None
    ) -> None:
        """Upsert a batch of message rows, quarantining those without an id.

        Args:
            unkeyed: The batch's rows without an id, if already computed.
        """
        if self._table.has_applied(batch_id):
            return
        if unkeyed is None:
            unkeyed = messages.filter("message_id IS NULL")
        _quarantine_rows(unkeyed, self.unkeyed_folder, batch_id)
        incoming = folders.checkpoint(merge_message_rows(messages))
        stored = self._table.read(matching=incoming.select("message_id"))
        merged = _join_stored_rows(incoming, stored, "message_id").withColumns(
            {
                **{name: least(name, f"stored.{name}") for name in MESSAGE_FACTS},
                **{
                    name: greatest(name, f"stored.{name}")
                    for name in MESSAGE_ENGAGEMENT_COLUMNS
                },
                "source_rows": expr("source_rows + zeroifnull(stored.source_rows)"),
            }
        )
        # A message whose season changes must also be deleted from its old partition.
        affected_seasons = expr("""IF(stored IS NULL OR season <=> stored.season,
                  array(season), array(season, stored.season))""")
        changes = merged.select(
            *merged.drop("season", "stored").columns,
            posexplode(affected_seasons).alias("placement", "season"),
        )
        self._table.upsert(changes, batch_id, delete_if=col("placement") > 0)

    def read(self, season: str | None = None) -> DataFrame:
        """Read all messages, or only the given season's partition."""
        return self._table.read() if season is None else self._table.read_split(season)

    def _prepare(self, backlog: Backlog) -> list[Batch]:
        """Scan once for rows without an id, since a load-time filter prunes no Parquet rows."""
        unkeyed = folders.checkpoint(
            backlog.tables["messages"].filter("message_id IS NULL")
        )

        def with_unkeyed(batch: Batch) -> Batch:
            batch_unkeyed = unkeyed.filter(col("batch") == batch.number).drop("batch")
            return batch._replace(tables={**batch.tables, "unkeyed": batch_unkeyed})

        return [with_unkeyed(batch) for batch in backlog.batches]

    def _apply(self, batch: Batch) -> None:
        self.merge(batch.tables["messages"], batch.number, batch.tables["unkeyed"])


class TotalsStore(Store):
    """Stores per-member activity totals, so profiles can be scored without rereading history.

    Members who have not registered yet are kept too: their messages and chats count once they do.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        name: str = "member_totals",
    ) -> None:
        self.settings = settings
        table = KeyedTable(
            spark,
            folders.child(folder, name),
            activity_totals_schema(settings),
            keys=["member_id"],
            combine=merge_totals,
        )
        super().__init__(table)

    def merge(self, activity: Tables, batch_id: int) -> None:
        """Aggregate a batch of registrations, messages and chats into the stored totals."""
        self._table.upsert(aggregate_activity(activity, self.settings), batch_id)

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Merge a batch of precomputed totals, which may have several rows per member."""
        self._table.upsert(merge_totals(totals), batch_id)

    def scored_profiles(self, accounts: DataFrame) -> DataFrame:
        """Join the stored totals to the labelled accounts and score the resulting profiles."""
        return score_profiles(
            finalize_profiles(join_member_tables(self._table.read(), accounts)),
            self.settings,
        )

    def _apply(self, batch: Batch) -> None:
        self.merge(batch.tables, batch.number)


def _join_stored_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Add each key's stored row as the struct ``stored``, which is null for a new key."""
    return incoming.join(
        stored.selectExpr(key, "struct(*) AS stored").hint("merge"), key, "left"
    )


def _quarantine_rows(df: DataFrame, folder: str, batch_id: int) -> None:
    folders.write_parquet(df, folders.child(folder, f"batch={batch_id}"))
