"""Streaming job that refreshes the lead table and global KPIs as activity arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fairlead.config import Settings
from fairlead.maintenance.stores import TotalsStore
from fairlead.operators.frames import persisted, union_all
from fairlead.reports.population import global_kpis
from fairlead.scoring.accounts import labelled_accounts
from fairlead.scoring.classes import lead_class
from fairlead.scoring.totals import activity_totals
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import ACTIVITY_TABLES
from fairlead.storage.folders import columnar_checkpoint
from fairlead.streaming.job import StreamJob


class LiveLeads(StreamJob):
    """Merges each micro-batch into per-member totals, then scores and classifies leads from them.

    One new row can change the class of any other member, so every batch overwrites the whole table.
    The cost scales with the number of members, not the length of their history.

    Args:
        static_tables: The member and dimension tables.
    """

    streamed = ACTIVITY_TABLES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        static_tables: Tables,
        settings: Settings,
    ) -> None:
        super().__init__(spark, folder)
        self._static = static_tables
        self._settings = settings
        self._totals = TotalsStore(spark, folder, settings, name="live_totals")
        self._leads = self.table(
            "live_leads",
            """member_id string, lead_class string, composite_score double, life_moment string,
            recency_bucket string, no_show boolean""",
            "member_id",
        )
        self._kpis = self.table(
            "live_kpis",
            """total_leads bigint, class_a bigint, class_b bigint, class_c bigint,
            median_score double, total_scored bigint, no_show_leads bigint""",
        )

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        # Checkpoint once at startup to avoid recomputing this in every micro-batch.
        accounts = columnar_checkpoint(labelled_accounts(self._static))
        increments = union_all(activity_totals(streams, self._settings))
        return {
            "live_leads": increments.writeStream.foreachBatch(
                partial(self._apply, accounts)
            )
        }

    def read(self) -> DataFrame:
        return self._leads.read()

    def kpis(self) -> DataFrame:
        """Return the global KPIs as of the latest completed micro-batch."""
        return self._kpis.read()

    def _apply(self, accounts: DataFrame, increments: DataFrame, batch_id: int) -> None:
        self._totals.add(increments, batch_id)
        required_columns = [
            *(name for name in self._leads.columns if name != "lead_class"),
            "eligible",
        ]
        rules = self._settings.scoring
        with persisted(
            self._totals.scored_profiles(accounts).select(*required_columns)
        ) as scored:
            leads = scored.filter("eligible")
            self._leads.replace(
                leads.withColumn("lead_class", lead_class(leads, rules)), batch_id
            )
            self._kpis.replace(global_kpis(scored, rules), batch_id)
