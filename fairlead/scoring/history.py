"""Point-in-time lead rankings, computed from the warehouse data available at each snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
)

from fairlead.config import Settings
from fairlead.functions.times import instant
from fairlead.operators.frames import union_all
from fairlead.scoring.accounts import (
    account_versions,
    unpack_account,
    with_dimension_labels,
)
from fairlead.scoring.leads import score_profiles, rank_leads
from fairlead.scoring.profiles import finalize_profiles
from fairlead.scoring.scores import SCORES
from fairlead.scoring.totals import activity_totals, merge_totals, running_totals
from fairlead.sources.readers import Tables
from fairlead.storage import folders

HISTORY_COLUMNS = ("as_of", "member_id", "lead_order", "lead_class", *SCORES)
HISTORY_SCHEMA = """
    as_of timestamp_ntz, member_id string, lead_order bigint, lead_class string,
    score_freshness double, score_intent double, score_completeness double,
    composite_score double"""

_SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def weekly_snapshot_times(as_of: datetime, weeks: int) -> list[datetime]:
    """Return ``weeks`` weekly snapshot times ending at ``as_of``, oldest first."""
    return [as_of - timedelta(weeks=offset) for offset in reversed(range(weeks))]


def score_profiles_as_of(
    tables: Tables, snapshot_times: Sequence[datetime], settings: Settings
) -> DataFrame:
    """Score profiles at each snapshot time (``as_of``), using only the rows loaded by then.

    Sources are read once regardless of the number of snapshots. Rows are aggregated by the first
    snapshot that includes them, giving at most one row per member and snapshot. Running totals
    then give the member's state at each change. Rows with a null load time are always included.
    """
    snapshot_times = sorted(set(snapshot_times))
    loaded_at = coalesce("loaded_at", instant(snapshot_times[0]))
    first_snapshot_index = sum(
        (loaded_at > instant(ts)).cast("int") for ts in snapshot_times
    )
    group_keys = ["member_id", "first_clock"]

    def aggregate_by_snapshot(totals_df: DataFrame) -> DataFrame:
        loaded_df = totals_df.filter(
            loaded_at <= instant(snapshot_times[-1])
        ).withColumn("first_clock", first_snapshot_index)
        return merge_totals(loaded_df, group_keys).repartition("member_id")

    source_dfs = [
        *activity_totals(tables, settings),
        account_versions(tables["members"]),
    ]
    changes_df = merge_totals(
        union_all(map(aggregate_by_snapshot, source_dfs)), group_keys
    )
    member_window = Window.partitionBy("member_id").orderBy("first_clock")
    last_snapshot_index = (
        lead("first_clock", default=len(snapshot_times)).over(member_window) - 1
    )
    states_df = running_totals(changes_df, member_window).withColumn(
        "last_clock", last_snapshot_index
    )

    valid_snapshot_times = F.slice(
        array(*map(instant, snapshot_times)),
        expr("first_clock + 1"),
        expr("last_clock - first_clock + 1"),
    )
    profiles_df = finalize_profiles(
        with_dimension_labels(unpack_account(states_df), tables)
    )
    snapshots_df = profiles_df.withColumn("as_of", explode(valid_snapshot_times)).drop(
        "first_clock", "last_clock"
    )
    return score_profiles(snapshots_df, settings, as_of="as_of")


def rank_leads_as_of(
    tables: Tables, snapshot_times: Sequence[datetime], settings: Settings
) -> DataFrame:
    """Rank and classify leads within each snapshot."""
    return rank_leads(
        score_profiles_as_of(tables, snapshot_times, settings),
        settings,
        HISTORY_COLUMNS,
        by=["as_of"],
    )


class ScoreHistory:
    """A Parquet table of historical rankings, partitioned by snapshot time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folders.child(folder, "score_history")

    def backfill(
        self, tables: Tables, snapshot_times: Sequence[datetime], settings: Settings
    ) -> list[datetime]:
        """Write any missing snapshots and return their timestamps."""
        missing_times = [
            ts
            for ts in snapshot_times
            if not folders.is_complete(self.spark, self._partition(ts))
        ]
        if missing_times:
            self.replace(tables, missing_times, settings)
        return missing_times

    def replace(
        self, tables: Tables, snapshot_times: Sequence[datetime], settings: Settings
    ) -> None:
        """Recompute and overwrite the given snapshots, leaving other partitions unchanged."""
        leads_df = rank_leads_as_of(tables, snapshot_times, settings)
        folders.claim(self.spark, self.folder)
        # Clear existing partitions first: dynamic overwrite only replaces snapshots that have leads.
        for partition_path in map(self._partition, snapshot_times):
            if folders.exists(self.spark, partition_path):
                empty_writer = leads_df.filter("false").write.option(
                    _SUCCESS_MARKER_CONFIG_KEY, False
                )
                empty_writer.parquet(partition_path, mode="overwrite")
        partition_values = map_from_arrays(
            array(*map(instant, snapshot_times)),
            lit([_format_partition_value(ts) for ts in snapshot_times]),
        )
        writer = leads_df.withColumn(
            "clock", partition_values[col("as_of")]
        ).write.partitionBy("clock")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )
        for ts in snapshot_times:
            folders.mark_complete(self.spark, self._partition(ts))

    def read(self, snapshot_times: Sequence[datetime]) -> DataFrame:
        """Read the stored rankings for the given snapshots, scanning only their partitions."""
        partition_paths = {
            folders.glob_escape(self._partition(ts)) for ts in snapshot_times
        }
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(*partition_paths)

    def _partition(self, snapshot_time: datetime) -> str:
        return folders.child(
            self.folder, f"clock={_format_partition_value(snapshot_time)}"
        )


def _format_partition_value(snapshot_time: datetime) -> str:
    return f"{snapshot_time:%Y-%m-%dT%H%M%S}"
