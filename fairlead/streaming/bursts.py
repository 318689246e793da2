"""Sessionize member actions into activity bursts, split by more than three days of inactivity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lag, lit
from pyspark.sql.streaming import DataStreamWriter

from fairlead.analytics.behaviour import extract_actions
from fairlead.functions.times import to_interval, time_bucket
from fairlead.operators.frames import persisted
from fairlead.sources.readers import Tables
from fairlead.streaming.job import StreamJob, for_each_update
from fairlead.streaming.sightings import deduplicate_stream

INACTIVITY_GAP_HOURS = 72

_SLOT_KEY = ("member_id", "slot")
_SPAN_SCHEMA = "started_at timestamp_ntz, ended_at timestamp_ntz, actions bigint, registrations bigint"


class ActivityBursts(StreamJob):
    """Maintains the bursts table, merging two bursts when a late-arriving action connects them.

    New actions are aggregated per member into 72-hour tumbling windows (slots); a slot never spans
    two bursts. Slots are then sessionized into bursts. Even the most active member has only
    122 slots a year.
    """

    streamed = ("registrations", "messages", "chats")
    needs = ("arrived_at",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._slots = self.table(
            "activity_slots",
            f"member_id string, slot bigint, {_SPAN_SCHEMA}",
            *_SLOT_KEY,
            combine=_merge_spans,
        )
        self._bursts = self.table(
            "bursts", f"member_id string, {_SPAN_SCHEMA}", "member_id", "started_at"
        )

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        spans = deduplicate_stream(extract_actions(streams)).withColumns(
            {
                "slot": time_bucket("acted_at", INACTIVITY_GAP_HOURS),
                "started_at": col("acted_at"),
                "ended_at": col("acted_at"),
                "actions": lit(1),
                "registrations": expr("int(kind = 'registration')"),
            }
        )
        return {"bursts": for_each_update(spans, self._apply, self._bursts)}

    def read(self) -> DataFrame:
        return self._bursts.read()

    def _apply(self, spans: DataFrame, batch_id: int) -> None:
        with (
            persisted(_merge_spans(spans)) as slot_updates_df,
            persisted(slot_updates_df.select("member_id").distinct()) as members_df,
        ):
            self._slots.upsert(slot_updates_df, batch_id)
            self._chain_anew(members_df, batch_id)

    def _chain_anew(self, members_df: DataFrame, batch_id: int) -> None:
        recomputed_df = _sessionize_slots(self._slots.read(members_df))
        stored_df = self._bursts.read(members_df).selectExpr(
            *self._bursts.keys, "actions AS stored"
        )
        # A burst's action count only increases, so an equal count means the burst is unchanged.
        changes_df = recomputed_df.join(stored_df, self._bursts.keys, "full").filter(
            "NOT actions <=> stored"
        )
        self._bursts.upsert(changes_df, batch_id, delete_if=isnull("actions"))


def _merge_spans(spans: DataFrame, by: tuple[str, ...] = _SLOT_KEY) -> DataFrame:
    return spans.groupBy(*by).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("actions").alias("actions"),
        F.sum("registrations").alias("registrations"),
    )


def _sessionize_slots(slots_df: DataFrame) -> DataFrame:
    member_window = Window.partitionBy("member_id").orderBy("slot")
    gap = col("started_at") - lag("ended_at").over(member_window)
    flagged_df = slots_df.withColumn(
        "after_pause", gap > to_interval(timedelta(hours=INACTIVITY_GAP_HOURS))
    )
    sessionized_df = flagged_df.withColumn(
        "burst", count_if("after_pause").over(member_window)
    )
    return _merge_spans(sessionized_df, by=("member_id", "burst"))
