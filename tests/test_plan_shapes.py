"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from fairlead.plans import loading, reporting, scoring
from tests.support import (
    to_multiset,
    get_physical_plan,
    stages_run,
    run_reference_sql,
    write_tables,
)


@pytest.fixture
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return verbose_session


def test_profiles_shuffle_each_table_once_and_broadcast_only_dimensions(
    session, small_folder
):
    plan = get_physical_plan(scoring.build_profiles(session, small_folder))
    assert plan.count("Exchange hashpartitioning(member_id") == 4
    assert sorted(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == [
        "domain_id",
        "level_id",
        "profile_id",
        "track_id",
    ]


def test_messages_scan_pushes_down_season_filter_and_prunes_columns(
    session, small_folder
):
    plan = get_physical_plan(scoring.score_profiles(session, small_folder))
    (scan,) = [line for line in plan.splitlines() if "messages.parquet" in line]
    assert "EqualTo(season,25/26)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == ["member_id", "season", "sent_at", "opened", "clicked"]


def test_report_scans_only_required_tables(session, small_folder):
    plan = get_physical_plan(reporting.class_distribution(session, small_folder))
    assert set(re.findall(r"(\w+)\.parquet", plan)) == {"registrations", "members"}


def test_audit_uses_more_shuffle_partitions_than_input_partitions(session, tmp_path):
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    for part in range(5):
        source = write_tables(
            tmp_path, {"messages": [{"message_id": str(part)}]}, f"part-{part}"
        )
    plan = get_physical_plan(loading.source_quality_audit(session, source))
    assert plan.count("messages.parquet") == 1
    exchange_pattern = r"Exchange hashpartitioning\(message_id.*, (\d+)\).*\n.*FileScan"
    assert re.findall(exchange_pattern, plan) == ["20"]


def test_audit_avoids_shuffling_every_duplicate_of_a_hot_row(spark, tmp_path):
    similar_rows = [
        {"topic": "a"},
        {"subtopic": "a"},
        {"topic": ""},
        {"member_id": " 1.0"},
    ]
    source = write_tables(tmp_path, {"messages": [*similar_rows * 2, *[{}] * 5_000]})
    with stages_run(spark) as stages:
        audit = to_multiset(loading.source_quality_audit(spark, source))
    assert audit == to_multiset(run_reference_sql("source_quality_audit", source))
    assert ("messages", 5_008, 5_003, 5_006, 2, 2, 5_008, 0, 0) in audit
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
