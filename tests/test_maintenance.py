"""Test table maintenance with replayed batches, late-arriving rows and interrupted runs."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fairlead.maintenance.purge import WorkingCopies
from fairlead.maintenance.stores import AccountStore, MessageStore
from fairlead.plans import maintaining
from fairlead.plans.defaults import SETTINGS
from fairlead.scoring.history import ScoreHistory, weekly_snapshot_times
from fairlead.sources.readers import load_tables
from fairlead.sources.schemas import KEYED_TABLES
from fairlead.storage import folders
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    SimulatedInterruption,
    to_multiset,
    make_source_df,
    get_physical_plan,
    stages_run,
    run_reference_sql,
    write_tables,
)

# Two loads with load times in every period, plus nulls. The second repeats rows from the first.
OVERLAPPING_SLICES = slice(None, 120), slice(100, None)


def simulate_interrupted_write(monkeypatch, suffix):
    """Interrupt writes to folders ending in `suffix`, leaving partial data and no success marker."""
    original_write = folders.write_parquet

    def interrupted_write(df, folder, *partition_by):
        if not folder.endswith(suffix):
            return original_write(df, folder, *partition_by)
        original_write(df.limit(1), folder, *partition_by)
        os.remove(folders.child(folder, folders.SUCCESS_MARKER))
        raise SimulatedInterruption

    monkeypatch.setattr(folders, "write_parquet", interrupted_write)


def test_late_arriving_older_version_does_not_overwrite_newer(spark, tmp_path):
    def make_version(member_id, month, consent):
        return {
            "member_id": member_id,
            "created_at": datetime(2026, month, 1),
            "consent": consent,
        }

    batches = {
        1: [
            make_version("gone", 1, "true"),
            make_version("kept", 3, "true"),
            make_version("nan", 1, "true"),
        ],
        2: [
            make_version("gone", 2, "false"),
            make_version("kept", 1, "false"),
            make_version("new", 2, "false"),
        ],
        3: [make_version("gone", 1, "true"), make_version("new", 1, "true")],
    }
    store = AccountStore(spark, str(tmp_path))
    for batch_id in (1, 2, 1, 3):
        store.merge(make_source_df(spark, "members", batches[batch_id]), batch_id)
    accounts_df = store.read().select(
        "member_id", "consent", "first_batch", "consent_withdrawn"
    )
    assert to_multiset(accounts_df) == to_multiset(
        [("gone", False, 1, True), ("kept", True, 1, False), ("new", False, 2, False)]
    )
    assert to_multiset(
        spark.read.parquet(store.unkeyed_folder).select("member_id")
    ) == {("nan",): 1}


def test_updated_message_moves_to_new_season_partition(spark, tmp_path):
    batches = {
        1: [
            {"message_id": "a", "season": "25/26", "opened": "true"},
            {"message_id": "b"},
            {},
        ],
        2: [{"message_id": "a", "season": "24/25"}, {"message_id": "b", "season": ""}],
    }
    store = MessageStore(spark, str(tmp_path))
    for batch_id in (1, 2, 2):
        store.merge(make_source_df(spark, "messages", batches[batch_id]), batch_id)

    def read_season(season):
        return to_multiset(
            store.read(season).select("message_id", "season", "opened", "source_rows")
        )

    row_a = ("a", "24/25", True, 2)
    row_b = ("b", "", False, 2)
    expected = {None: [row_a, row_b], "24/25": [row_a], "": [row_b], "25/26": []}
    assert all(
        read_season(season) == to_multiset(rows) for season, rows in expected.items()
    )
    assert "PartitionFilters: [isnotnull(split" in get_physical_plan(
        store.read("24/25")
    )
    assert spark.read.parquet(store.unkeyed_folder).count() == 1


def test_null_id_messages_are_found_in_one_scan_across_batches(spark, tmp_path):
    months = [datetime(2026, month, 1) for month in range(1, 5)]
    messages = [
        {"message_id": key, "loaded_at": ts} for ts in months for key in ("a", None)
    ] * 50
    source = write_tables(tmp_path, {"messages": messages})
    with stages_run(spark) as stages:
        merged = to_multiset(
            maintaining.message_upsert(spark, source, boundaries=months[1:])
        )
    assert merged == to_multiset(run_reference_sql("message_upsert", source))
    # Expect one scan to populate the ledger, one to find null IDs, and one per batch.
    assert sum(stage.inputRecords() >= len(messages) for stage in stages) == 2 + len(
        months
    )


@pytest.mark.parametrize(
    "keyed", [[], [{"message_id": ""}] * 2], ids=["no ids", "an empty id"]
)
def test_null_id_messages_are_quarantined_unchanged_by_batch(spark, tmp_path, keyed):
    early_message = {
        "member_id": " 1.0",
        "topic": "a",
        "loaded_at": datetime(2025, 1, 1),
    }
    source = write_tables(
        tmp_path / "in", {"messages": [early_message, early_message, {}, *keyed]}
    )
    merged_df = maintaining.message_upsert(spark, source, out=str(tmp_path))
    assert to_multiset(merged_df) == to_multiset(
        run_reference_sql("message_upsert", source)
    )
    for batch_id, rows in {1: [early_message, early_message], 2: [], 3: [{}]}.items():
        quarantined_df = spark.read.parquet(
            str(tmp_path / "messages_without_id" / f"batch={batch_id}")
        )
        assert to_multiset(quarantined_df) == to_multiset(
            make_source_df(spark, "messages", rows)
        )


@pytest.mark.parametrize(
    "job", ["member_upsert", "message_upsert", "incremental_profile_refresh"]
)
def test_merge_resumes_after_interruption(
    spark, odd_folder, tmp_path, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        simulate_interrupted_write(patch, "2.changes")
        getattr(maintaining, job)(spark, odd_folder, out=str(tmp_path))
    resumed_df = getattr(maintaining, job)(spark, odd_folder, out=str(tmp_path))
    assert to_multiset(resumed_df) == to_multiset(run_reference_sql(job, odd_folder))


@pytest.mark.parametrize(
    "job", ["member_upsert", "message_upsert", "incremental_profile_refresh"]
)
def test_rerun_merges_newly_arrived_rows(spark, tmp_path, job):
    opt_in = {
        "member_id": "leaver",
        "consent": "true",
        "loaded_at": datetime(2025, 6, 1),
    }
    withdrawal = {"member_id": "leaver", "created_at": SETTINGS.as_of}
    first_load, second_load = (
        {name: rows[row_slice] for name, rows in generate_edge_case_tables().items()}
        for row_slice in OVERLAPPING_SLICES
    )
    first_load["members"].append(opt_in)
    second_load["members"].append(withdrawal)
    output_path = tmp_path / "out"

    def run_job(source):
        return to_multiset(
            getattr(maintaining, job)(spark, source, out=str(output_path))
        )

    run_job(write_tables(tmp_path / "in", first_load))
    source = write_tables(tmp_path / "in", second_load, "part-1")
    merged = run_job(source)
    assert merged == to_multiset(run_reference_sql(job, source))
    if job == "member_upsert":
        assert ("leaver", SETTINGS.as_of, None, None, False, 1, True) in merged
    files_before = set(output_path.rglob("*"))
    assert run_job(source) == merged
    assert set(output_path.rglob("*")) == files_before


def test_history_backfill_resumes_with_missing_weeks(
    spark, odd_folder, tmp_path, monkeypatch
):
    tables = load_tables(spark, odd_folder)
    history = ScoreHistory(spark, str(tmp_path))
    snapshot_times = weekly_snapshot_times(SETTINGS.as_of, 3)

    def interrupt_second_week(spark, folder, mark_complete=folders.mark_complete):
        if folder.endswith("2026-04-27T120000"):
            next(Path(folder).glob("part-*")).unlink()
            raise SimulatedInterruption
        mark_complete(spark, folder)

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(folders, "mark_complete", interrupt_second_week)
        history.backfill(tables, snapshot_times, SETTINGS)
    assert history.backfill(tables, snapshot_times, SETTINGS) == snapshot_times[1:]
    assert history.backfill(tables, snapshot_times, SETTINGS) == []
    history.replace(tables, snapshot_times[:1], SETTINGS)

    expected = run_reference_sql("weekly_score_history", odd_folder)
    for requested_times in (snapshot_times, snapshot_times[:1]):
        assert to_multiset(history.read(requested_times)) == to_multiset(
            row for row in expected if row["as_of"] in requested_times
        )

    history.replace(
        tables | {"members": tables["members"].filter("false")},
        snapshot_times[:1],
        SETTINGS,
    )
    assert to_multiset(history.read(snapshot_times)) == to_multiset(
        row for row in expected if row["as_of"] in snapshot_times[1:]
    )


@pytest.mark.parametrize("step", ["1.full", "chats.parquet", "members.parquet"])
def test_interrupted_purge_resumes_and_leaves_no_residual_data(
    spark, tmp_path, monkeypatch, step
):
    closed = {
        "member_id": "1",
        "status": "Compte clos ",
        "created_at": datetime(2026, 1, 2),
    }
    reopened = [
        {**closed, "member_id": "2"},
        {"member_id": "2", "created_at": SETTINGS.as_of},
    ]
    # The synthetic feedback value marks the rows that must be purged.
    chats = [{"member_id": " 1.0", "feedback": "erase me"}, {"member_id": "2"}, {}] * 2
    source = write_tables(
        tmp_path / "in", {"members": [closed, *reopened], "chats": chats}
    )
    original_contents = {
        file: file.read_bytes() for file in Path(source).rglob("part-*")
    }
    output_path = tmp_path / "out"

    for table, df in load_tables(spark, source, KEYED_TABLES).items():
        folders.write_parquet(
            df, str(output_path / "working_copies" / f"{table}.parquet")
        )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        simulate_interrupted_write(patch, step)
        maintaining.purge_closed_accounts(spark, source, out=str(output_path))
    for _ in range(2):
        report_df = maintaining.purge_closed_accounts(
            spark, source, out=str(output_path)
        )
        assert to_multiset(report_df) == to_multiset(
            run_reference_sql("purge_closed_accounts", source)
        )

    assert not any(
        "erase me" in str(pq.read_table(f).to_pylist())
        for f in output_path.rglob("part-*")
    )
    assert sorted(folder.name for folder in output_path.iterdir()) == [
        "erased_keys",
        "working_copies",
    ]
    assert to_multiset(WorkingCopies(spark, str(output_path)).erased_keys()) == {
        ("1", "2026-05-04"): 1
    }
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_subsequent_purge_ingests_new_rows_and_erases_newly_closed_accounts(
    spark, tmp_path
):
    def make_version(member_id, month, status=None):
        return {
            "member_id": member_id,
            "created_at": datetime(2026, month, 1),
            "status": status,
        }

    def run_purge(day, **new_rows_by_table):
        source = write_tables(tmp_path / "in", new_rows_by_table, f"part-{day}")
        settings = replace(SETTINGS, as_of=datetime(2026, 5, day))
        report_df = maintaining.purge_closed_accounts(
            spark, source, settings, str(tmp_path)
        )
        return {table: tuple(counts) for table, *counts in report_df.collect()}

    members = [
        make_version("1", 1, "Compte clos"),
        make_version("2", 1),
        make_version("3", 1),
    ]
    assert run_purge(4, members=members, chats=members, messages=members[2:])[
        "chats"
    ] == (3, 1, 1, 2)
    message_files_before = set(tmp_path.glob("working_copies/messages.parquet/*"))
    changes = [make_version("1", 5), make_version("2", 5, "Compte clos")]
    assert run_purge(11, members=changes, chats=members)["chats"] == (4, 2, 1, 2)
    copies = WorkingCopies(spark, str(tmp_path))
    assert to_multiset(copies.read("members").select("member_id")) == {("3",): 1}
    assert to_multiset(copies.read("chats").select("member_id")) == {("3",): 2}
    assert (
        set(tmp_path.glob("working_copies/messages.parquet/*")) == message_files_before
    )
