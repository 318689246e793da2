"""Streaming counts that deduplicate redelivered and updated rows."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date, window
from pyspark.sql.streaming import DataStreamWriter

from fairlead.functions.text import parse_flag, has_key
from fairlead.functions.times import week_start
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import MESSAGE_ENGAGEMENT_COLUMNS
from fairlead.storage import folders
from fairlead.streaming.job import StreamJob, for_each_update
from fairlead.streaming.sightings import flag_first_seen_facts


class LiveCounts(StreamJob):
    """Maintains counts per group, incremented by the facts first seen in each micro-batch."""

    name: str
    #: Grouping column names mapped to their data types.
    groups: dict[str, str]
    counts: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        column_types = {**self.groups, **dict.fromkeys(self.counts, "bigint")}
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        self._totals = self.table(self.name, schema, *self.groups, combine=self._add_up)

    @abstractmethod
    def increments(self, streams: Tables) -> DataFrame:
        """Return the grouping columns and a numeric or boolean increment for each count."""

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        def upsert_counts(increments: DataFrame, batch_id: int) -> None:
            self._totals.upsert(self._add_up(increments), batch_id)

        return {
            self.name: for_each_update(
                self.increments(streams), upsert_counts, self._totals
            )
        }

    def read(self) -> DataFrame:
        return self._totals.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = [expr(f"sum(bigint({name})) AS {name}") for name in self.counts]
        return df.groupBy(*self.groups).agg(*sum_exprs)


class WeeklyChats(LiveCounts):
    """Counts total, ended and anonymous assistant sessions per week."""

    streamed = ("chats",)
    name = "weekly_chats"
    groups = {"week_start": "date"}
    counts = ("sessions", "ended", "anonymous")

    def increments(self, streams: Tables) -> DataFrame:
        session_key = ["chat_id", "created_at"]
        facts = {
            "sessions": lit(True),
            "ended": col("status") == "ended",
            "identified": has_key("member_id"),
        }
        # If a session's member ID arrives in a later batch, the anonymous count is decremented.
        return flag_first_seen_facts(
            streams["chats"].dropna(subset=session_key), session_key, facts
        ).withColumns(
            {
                "week_start": week_start("created_at"),
                "anonymous": expr("int(sessions) - int(identified)"),
            }
        )


class DailyEngagement(LiveCounts):
    """Counts sends, opens, clicks and unsubscribes per day and service.

    Rows with a null message ID or send time are written to the ``quarantine`` Parquet folder.
    """

    streamed = ("messages",)
    needs = ("service",)
    name = "daily_engagement"
    groups = {"sent_day": "date", "service": "string"}
    counts = ("sent", *MESSAGE_ENGAGEMENT_COLUMNS)

    _USABLE = "message_id IS NOT NULL AND sent_at IS NOT NULL"

    def increments(self, streams: Tables) -> DataFrame:
        return flag_first_seen_facts(
            streams["messages"]
            .filter(self._USABLE)
            .withColumn("sent_day", to_date("sent_at")),
            [*self.groups, "message_id"],
            {
                "sent": lit(True),
                **{name: parse_flag(name) for name in MESSAGE_ENGAGEMENT_COLUMNS},
            },
        )

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        invalid_rows_writer = (
            streams["messages"]
            .filter(f"NOT ({self._USABLE})")
            .writeStream.format("parquet")
        )
        quarantine_writer = invalid_rows_writer.option(
            "path", folders.child(self.folder, "quarantine")
        )
        return {**super().writers(streams), "quarantine": quarantine_writer}


class FairArrivals(LiveCounts):
    """Counts arrivals per fair in one-hour windows that slide every 15 minutes."""

    streamed = ("registrations",)
    needs = ("arrived_at",)
    name = "fair_arrivals"
    groups = {"event_code": "string", "window_start": "timestamp_ntz"}
    counts = ("arrivals",)

    def increments(self, streams: Tables) -> DataFrame:
        arrival_key = ["event_code", "registration_id", "arrived_at"]
        arrivals = (
            streams["registrations"]
            .filter(parse_flag("showed_up"))
            .dropna(subset=arrival_key)
        )
        return (
            flag_first_seen_facts(arrivals, arrival_key, {"arrivals": lit(True)})
            .withColumn("hour", window("arrived_at", "1 hour", "15 minutes"))
            .withColumn("window_start", col("hour.start"))
        )
