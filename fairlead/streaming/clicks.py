"""Click streaming jobs: alerts for sales, and a follow-up list of unconverted clicks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from fairlead.analytics.behaviour import extract_actions
from fairlead.config import Settings
from fairlead.functions.times import to_interval, instant, time_bucket
from fairlead.operators.frames import persisted, union_all
from fairlead.operators.skew import lookup_join
from fairlead.scoring.accounts import current_accounts
from fairlead.scoring.eligibility import with_eligibility
from fairlead.sources.filters import filter_by_season
from fairlead.sources.readers import Tables
from fairlead.storage import folders
from fairlead.streaming.job import StreamJob, for_each_update
from fairlead.streaming.sightings import deduplicate_stream

CONVERSION_HOURS = 48
_CONVERSION_WINDOW = timedelta(hours=CONVERSION_HOURS)
_SLOT_KEY = ("member_id", "slot")


class ClickAlerts(StreamJob):
    """Emits one alert per contactable member and click date. Alerts contain no contact data."""

    streamed = ("messages",)

    def __init__(
        self, spark: SparkSession, folder: str, members: DataFrame, settings: Settings
    ) -> None:
        super().__init__(spark, folder)
        accounts = with_eligibility(
            current_accounts(members), settings.as_of, settings.contact
        )
        self._contactable = accounts.filter("eligible").select("member_id", "region")
        self._season = settings.season
        schema = "member_id string, click_day date, region string, batch bigint"
        self._alerts = self.table("click_alerts", schema, "member_id", "click_day")

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        # Checkpoint once at startup to avoid recomputing this in every micro-batch.
        contactable = folders.checkpoint(self._contactable)

        def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
            with persisted(batch_df), persisted(
                batch_df.select("member_id").distinct()
            ) as member_ids:
                clickers = lookup_join(
                    contactable, member_ids, ["member_id"], "left_semi"
                )
                alerts = clickers.join(batch_df, "member_id").withColumn(
                    "batch", lit(batch_id)
                )
                self._alerts.upsert(alerts, batch_id)

        clicks = extract_actions(
            {"messages": filter_by_season(streams["messages"], self._season)}, "click"
        )
        click_days = deduplicate_stream(
            clicks.select("member_id", to_date("acted_at").alias("click_day"))
        )
        return {
            "click_alerts": for_each_update(click_days, upsert_alerts, self._alerts)
        }

    def read(self) -> DataFrame:
        return self._alerts.read().drop("batch")

    def raised_after(self, batch_id: int) -> DataFrame:
        """Return the alerts raised after ``batch_id``, including their ``batch`` column."""
        return self._alerts.read().filter(col("batch") > batch_id)


class UnconvertedClicks(StreamJob):
    """Tracks clicks with no registration by the same member in the following 48 hours.

    A registration may arrive long after the click it converts, and a stream-stream join cannot
    retract rows it has emitted. Events are instead bucketed into 48-hour slots. A click is converted
    if the last registration in its slot is at or after the click, or the first one in the next slot
    is within the conversion window. Only those two registration timestamps are stored per member
    and slot, so each click joins exactly one row.
    """

    streamed = ("messages", "registrations")

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime) -> None:
        super().__init__(spark, folder)
        self._as_of = as_of
        key_schema = "member_id string, slot bigint"
        bounds_schema = (
            f"{key_schema}, last_within timestamp_ntz, first_after timestamp_ntz"
        )
        self._slots = self.table("registration_slots", bounds_schema, *_SLOT_KEY)
        clicks_schema = f"{key_schema}, sent_at timestamp_ntz"
        self._open_clicks = self.table(
            "open_clicks", clicks_schema, *_SLOT_KEY, "sent_at"
        )

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        events = extract_actions(streams, "click", "registration")
        bucketed_events = events.withColumn(
            "slot", time_bucket("acted_at", CONVERSION_HOURS)
        )
        return {
            "unconverted_clicks": bucketed_events.writeStream.foreachBatch(self._apply)
        }

    def read(self) -> DataFrame:
        """Return the unconverted clicks whose 48-hour conversion window has expired."""
        is_expired = col("sent_at") <= instant(self._as_of - _CONVERSION_WINDOW)
        return (
            self._open_clicks.read().filter(is_expired).select("member_id", "sent_at")
        )

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        with persisted(events.distinct()) as distinct_events:
            # Each registration contributes to the bounds of its own slot and the previous one.
            bounds = distinct_events.filter("kind = 'registration'").selectExpr(
                "member_id",
                """stack(2, slot, acted_at, NULL, slot - 1, NULL, acted_at)
                   AS (slot, last_within, first_after)""",
            )
            clicks = distinct_events.filter("kind = 'click'").selectExpr(
                *_SLOT_KEY, "acted_at AS sent_at"
            )
            with persisted(
                union_all([bounds, clicks]).select(*_SLOT_KEY).distinct()
            ) as affected_keys:
                self._record_bounds(bounds, affected_keys, batch_id)
                self._judge_clicks(clicks, affected_keys, batch_id)

    def _record_bounds(
        self, bounds: DataFrame, affected_keys: DataFrame, batch_id: int
    ) -> None:
        merged = (
            union_all([self._slots.read(affected_keys), bounds])
            .groupBy(*_SLOT_KEY)
            .agg(
                expr("max(last_within) last_within"),
                expr("min(first_after) first_after"),
            )
        )
        self._slots.upsert(merged, batch_id)

    def _judge_clicks(
        self, clicks: DataFrame, affected_keys: DataFrame, batch_id: int
    ) -> None:
        """Upsert new and pending clicks in the affected slots, deleting those that converted."""
        pending_clicks = union_all(
            [self._open_clicks.read(affected_keys), clicks]
        ).distinct()
        converted_in_next_slot = expr("first_after - sent_at") <= to_interval(
            _CONVERSION_WINDOW
        )
        with persisted(self._slots.read(affected_keys)) as bounds:
            self._open_clicks.upsert(
                lookup_join(pending_clicks, bounds, _SLOT_KEY, "left"),
                batch_id,
                delete_if=expr("last_within >= sent_at") | converted_in_next_slot,
            )
