"""Tests for published outputs. CSV and JSON files are read back without Spark."""

import json
from datetime import date

import pytest

from fairlead.operators.frames import literal_frame
from fairlead.plans import publishing
from fairlead.plans.defaults import SETTINGS
from fairlead.products import files
from fairlead.products.audiences import read_audiences
from fairlead.products.feeds import WeeklyFeed
from fairlead.products.scoring_run import run_scoring
from fairlead.reports.selections import Selection
from fairlead.sources.readers import SourceError, load_tables
from tests.support import (
    to_multiset,
    read_csv_records,
    get_physical_plan,
    run_reference_sql,
    write_tables,
)

SECTIONS = [
    "kpis",
    "abc_distribution",
    "life_moments",
    "region_scores",
    "recency_buckets",
    "noshow_by_level",
    "crm_campaigns",
    "chatbot_weekly",
    "top_leads",
    "filter_options",
]


def read_json_document(folder):
    (file,) = (folder / "dashboard.json").glob("part-*")
    return json.loads(file.read_text(encoding="utf-8"))


def assert_ranked_descending(rows):
    sort_keys = [(float(row["composite_score"]), row["member_id"]) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.usefixtures("no_shortcuts")
def test_scoring_run_writes_consistent_outputs_and_rerun_overwrites_them(
    spark, odd_folder, empty_folder, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    reports = run_scoring(load_tables(spark, odd_folder), SETTINGS, str(tmp_path))
    scored, leads = (
        read_csv_records(tmp_path / name)
        for name in ("scored_profiles.csv", "leads.csv")
    )
    for records in (scored, leads):
        assert_ranked_descending(records)
        assert not {"email", "phone", "birth_date"} & set(records[0])

    dashboard = read_json_document(tmp_path)
    assert list(dashboard) == SECTIONS
    assert (
        dashboard["kpis"]["total_scored"]
        == len(scored)
        == reports["coverage"][0].profiles
    )
    assert (
        dashboard["kpis"]["total_leads"]
        == len(leads)
        == reports["compliance funnel"][0].kept
    )
    display_records = {
        lead["member_id"]: lead
        for lead in run_reference_sql("display_records", odd_folder)
    }
    top_ids = [lead["member_id"] for lead in leads[:20]]
    assert dashboard["top_leads"] == [
        display_records[member_id] for member_id in top_ids
    ]
    assert [lead.member_id for lead in reports["best leads"]] == top_ids[:5]
    for section, job in [
        ("region_scores", "region_scores"),
        ("chatbot_weekly", "weekly_chats"),
    ]:
        assert dashboard[section] == sorted(
            run_reference_sql(job, odd_folder), key=lambda r: r.pop("position")
        )

    run_scoring(load_tables(spark, empty_folder), SETTINGS, str(tmp_path))
    assert read_csv_records(tmp_path / "leads.csv") == []
    assert read_csv_records(tmp_path / "scored_profiles.csv") == []
    dashboard = read_json_document(tmp_path)
    assert list(dashboard) == SECTIONS
    assert (dashboard["kpis"]["median_score"], dashboard["top_leads"]) == (None, [])
    assert (tmp_path / "notes.txt").exists()


def test_nothing_is_written_if_source_is_incomplete(spark, tmp_path):
    with pytest.raises(SourceError):
        publishing.lead_scoring_run(
            spark, str(tmp_path / "in"), out=str(tmp_path / "out")
        )
    assert not list(tmp_path.iterdir())


def test_nothing_is_written_if_output_path_holds_unrelated_data(
    spark, odd_folder, tmp_path
):
    (tmp_path / "leads.csv").write_text("not ours")
    with pytest.raises(FileExistsError):
        publishing.lead_scoring_run(spark, odd_folder, out=str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("[!.]*")] == ["not ours"]


@pytest.mark.usefixtures("no_shortcuts")
def test_only_selections_with_leads_are_exported(spark, odd_folder, tmp_path):
    selections = {
        "hot": Selection(lead_class="A"),
        "absent": Selection(no_show=True),
        "nobody": Selection(region="Atlantide"),
    }
    publishing.selection_export(
        spark, odd_folder, out=str(tmp_path), selections=selections
    )
    export_paths = sorted(tmp_path.glob("*.csv"))
    assert [path.stem for path in export_paths] == [
        "leads_A_2026-05-04",
        "leads_all_2026-05-04",
    ]
    for path in export_paths:
        assert_ranked_descending(read_csv_records(path))


def test_dashboard_lists_every_filter_value(spark, tmp_path):
    regions = sorted(f"region {number}" for number in range(3_000))
    members = [
        {"member_id": region, "region": region, "consent": "true"} for region in regions
    ]
    source = write_tables(
        tmp_path / "in", {"members": members, "registrations": members}
    )
    publishing.dashboard_report(spark, source, out=str(tmp_path))
    assert read_json_document(tmp_path)["filter_options"]["regions"] == regions


def test_existing_export_is_emptied_when_no_leads_remain(spark, tmp_path):
    member = {"member_id": "1", "consent": "true", "region": "Île"}
    export_path = tmp_path / "leads_all_2026-05-04.csv"
    selections = {"all": Selection()}
    source = write_tables(
        tmp_path / "in", {"members": [member], "registrations": [member]}
    )
    options = {"out": str(tmp_path), "selections": selections, "byte_order_mark": True}
    exported_df = publishing.selection_export(spark, source, **options)
    assert to_multiset(exported_df.select("member_id", "region")) == to_multiset(
        [("1", "Île")]
    )
    for file in export_path.glob("part-*"):
        assert file.read_bytes().startswith("member_id,".encode("utf-8-sig"))

    write_tables(
        tmp_path / "in", {"members": [{**member, "consent": "false"}]}, "part-1"
    )
    assert publishing.selection_export(spark, source, **options).count() == 0
    assert read_csv_records(export_path) == []


def test_export_names_prevent_path_traversal_and_collisions(spark, tmp_path):
    run_date = date(2026, 5, 4)
    assert (
        "/"
        not in files.selection_file(
            files.export_name(Selection(region="../x"), run_date)
        ).name
    )
    colliding_selections = {"all": Selection(), "absent": Selection(no_show=True)}
    with pytest.raises(ValueError, match="must differ"):
        files.export_selections(
            spark.range(0), colliding_selections, run_date, str(tmp_path)
        )


def test_no_show_outputs_are_partitioned_by_fair(spark, odd_folder, tmp_path):
    report = publishing.fair_no_show_report(
        spark, odd_folder, out=str(tmp_path)
    ).collect()
    partition_dirs = list((tmp_path / "no_show_report").glob("fair=*"))
    assert len(partition_dirs) == len({row.event_code for row in report})
    for partition_dir in partition_dirs:
        records = read_csv_records(partition_dir)
        members = read_csv_records(
            tmp_path / "reengageable_members" / partition_dir.name
        )
        assert len({row["event_code"] for row in records + members}) == 1
        assert len(members) == sum(int(record["reengageable"]) for record in records)
        assert all(list(member) == ["event_code", "member_id"] for member in members)


def test_reading_one_audience_uses_partition_pruning(spark, odd_folder, tmp_path):
    all_rows = publishing.segment_audiences(
        spark, odd_folder, out=str(tmp_path)
    ).collect()
    finance_df = read_audiences(spark, str(tmp_path), "financial_entry")
    assert "PartitionFilters: [isnotnull(life_moment" in get_physical_plan(finance_df)
    assert to_multiset(finance_df) == to_multiset(
        row for row in all_rows if row.life_moment == "financial_entry"
    )
    assert set(to_multiset(finance_df.select("consent", "optin_finance"))) == {
        (True, True)
    }


@pytest.fixture
def ranking(spark):
    def make_ranking_df(**class_by_member):
        leads = [
            (m, c, rank, 9.0 - rank)
            for rank, (m, c) in enumerate(class_by_member.items(), 1)
        ]
        schema = "member_id string, lead_class string, lead_order bigint, composite_score double"
        return literal_frame(spark, leads, schema)

    return make_ranking_df


def test_feed_reports_all_changes_after_skipped_week(spark, tmp_path, ranking):
    feed = WeeklyFeed(spark, str(tmp_path))
    run_date = date(2026, 5, 4)
    feed.start(ranking(gone="A", stays="A", late="B"), date(2026, 4, 20))
    feed.advance(
        ranking(late="A", brief="A", stays="B"), ranking(stays="A", late="A"), run_date
    )
    assert to_multiset(
        feed.changes(run_date).select("member_id", "change", "old_order")
    ) == to_multiset(
        [("gone", "withdrawn", 1), ("stays", "stayed", 2), ("late", "entered", 1)]
    )


def test_feed_update_matches_ranking_and_is_idempotent(spark, tmp_path, ranking):
    old_df = ranking(s="A", d="A", w="A", e="B", c="C")
    new_df = ranking(e="A", s="A", d="B", c="C")
    feed = WeeklyFeed(spark, str(tmp_path))
    run_date = date(2026, 5, 4)
    for _ in range(2):
        feed.start(old_df, date(2026, 4, 27))
        feed.advance(old_df, new_df, run_date)
        assert to_multiset(feed.read()) == to_multiset([("e", 1, 8.0), ("s", 2, 7.0)])
        changes = dict(feed.changes(run_date).select("member_id", "change").collect())
        assert changes == {
            "s": "stayed",
            "d": "demoted",
            "w": "withdrawn",
            "e": "entered",
        }
