"""Tests that streaming results match batch results despite out-of-order data, restarts and replays."""

import threading
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from fairlead import plans
from fairlead.plans import streams
from fairlead.plans.defaults import SETTINGS
from fairlead.sources.readers import load_tables
from fairlead.sources.schemas import ACTIVITY_TABLES
from fairlead.storage import folders
from fairlead.streaming.clicks import ClickAlerts
from fairlead.streaming.counters import WeeklyChats
from fairlead.streaming.job import read_streams
from fairlead.streaming.live_leads import LiveLeads
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    SimulatedInterruption,
    to_multiset,
    make_source_df,
    run_reference_sql,
    write_tables,
)

START = datetime(2026, 3, 1, 9)


def write_activity_batch(folder, batch_index, of):
    """Append one batch of edge-case activity rows, not ordered by event time, to a source folder."""
    tables = generate_edge_case_tables()
    activity = {name: tables[name][batch_index::of] for name in ACTIVITY_TABLES}
    return write_tables(
        folder, activity if batch_index else tables | activity, f"part-{batch_index}"
    )


def delete_last_commit(output_dir):
    """Force Spark to replay the last micro-batch, simulating a crash just before its commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()


def hours_later(hours):
    return START + timedelta(hours=hours)


@pytest.mark.parametrize("name", plans.jobs(streams))
def test_stream_matches_batch_after_late_data_restart_and_replay(spark, tmp_path, name):
    job = getattr(streams, name)
    output_dir = tmp_path / "out"
    job(spark, write_activity_batch(tmp_path / "in", 0, of=2), out=str(output_dir))
    delete_last_commit(output_dir)
    source = write_activity_batch(tmp_path / "in", 1, of=2)
    assert to_multiset(job(spark, source, out=str(output_dir))) == to_multiset(
        run_reference_sql(name, source)
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path):
    for batch_index in range(3):
        source = write_activity_batch(tmp_path / "in", batch_index, of=3)
    job = WeeklyChats(spark, str(tmp_path / "out"))
    chats = read_streams(spark, source, job.streamed, bytes_per_batch=1)
    (query,) = job.start(chats, availableNow=True)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert to_multiset(job.read()) == to_multiset(
        run_reference_sql("stream_weekly_chats", source)
    )


@pytest.mark.parametrize(
    "name", ["live_leads", "click_alerts", "unconverted_clicks", "activity_bursts"]
)
def test_micro_batches_do_not_leak_checkpoints(spark, odd_folder, monkeypatch, name):
    def guarded_shared_folder(session, original_shared_folder=folders.shared_folder):
        assert threading.current_thread() is threading.main_thread()
        return original_shared_folder(session)

    monkeypatch.setattr(folders, "shared_folder", guarded_shared_folder)
    assert getattr(streams, f"stream_{name}")(spark, odd_folder).count() > 0


def test_live_leads_publishes_global_kpis(spark, odd_folder, tmp_path):
    job = LiveLeads(spark, str(tmp_path), load_tables(spark, odd_folder), SETTINGS)
    job.catch_up(odd_folder)
    assert to_multiset(job.kpis()) == to_multiset(
        run_reference_sql("global_kpis", odd_folder)
    )


def test_messages_missing_id_or_timestamp_are_quarantined(spark, tmp_path):
    messages = [
        {"message_id": "a", "sent_at": START},
        {"message_id": "b"},
        {"sent_at": START},
    ]
    source = write_tables(tmp_path / "in", {"messages": messages})
    assert (
        streams.stream_daily_engagement(spark, source, out=str(tmp_path)).first().sent
        == 1
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert to_multiset(quarantine_df.select("message_id")) == to_multiset(
        [("b",), (None,)]
    )


def test_click_alerts_fire_once_per_day_for_contactable_members_only(spark, tmp_path):
    members = make_source_df(
        spark, "members", [{"member_id": "1", "consent": "true"}, {"member_id": "2"}]
    )
    job = ClickAlerts(spark, str(tmp_path / "out"), members, SETTINGS)
    for batch_index, hour_offsets in enumerate([(0, 1), (2, 24)]):
        clicks = [
            {
                "member_id": member_id,
                "season": "25/26",
                "clicked": "true",
                "sent_at": hours_later(hours),
            }
            for member_id in "123"
            for hours in hour_offsets
        ]
        job.catch_up(
            write_tables(tmp_path / "in", {"messages": clicks}, f"part-{batch_index}")
        )
    assert job.read().count() == 2
    assert to_multiset(job.raised_after(0)) == to_multiset(
        [("1", hours_later(24).date(), None, 1)]
    )


def test_late_event_merges_two_bursts_after_failure_recovery(
    spark, tmp_path, monkeypatch
):
    def ingest_and_get_bursts(part_name, *hour_offsets):
        chats = [
            {"member_id": "1", "created_at": hours_later(hours)}
            for hours in hour_offsets
        ]
        source = write_tables(tmp_path / "in", {"chats": chats}, part_name)
        return to_multiset(
            streams.stream_activity_bursts(spark, source, out=str(tmp_path / "out"))
        )

    def fail_on_bursts_write(df, folder, original_write=folders.write_parquet):
        if "/bursts/" in folder:
            raise SimulatedInterruption
        original_write(df, folder)

    assert len(ingest_and_get_bursts("part-0", 0, 144)) == 2
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "write_parquet", fail_on_bursts_write)
        ingest_and_get_bursts("part-1", 72)
    assert ingest_and_get_bursts("part-2") == to_multiset(
        [("1", START, hours_later(144), 3, 0)]
    )


def test_late_registration_converts_clicks_within_conversion_window(spark, tmp_path):
    def ingest_and_get_unconverted(part_name, **tables):
        source = write_tables(tmp_path / "in", tables, part_name)
        unconverted_df = streams.stream_unconverted_clicks(
            spark, source, out=str(tmp_path / "out")
        )
        return sorted(row.sent_at for row in unconverted_df.collect())

    timestamps = [hours_later(hours) for hours in (-0.001, 0, 30, 48, 48.001)]
    clicks = [
        {"member_id": "1", "clicked": "true", "sent_at": sent_at}
        for sent_at in timestamps
    ]
    signup = {"member_id": "1.0", "registered_at": hours_later(48)}
    assert ingest_and_get_unconverted("part-0", messages=clicks) == timestamps
    assert ingest_and_get_unconverted("part-1", registrations=[signup]) == [
        timestamps[0],
        timestamps[-1],
    ]
    assert ingest_and_get_unconverted("part-2", messages=clicks) == [
        timestamps[0],
        timestamps[-1],
    ]
