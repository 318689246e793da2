"""Tests for loading, exporting and sampling tables, using synthetic and deliberately malformed files."""

import gzip
import math
import os
from collections import Counter
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from fairlead import plans
from fairlead.operators.frames import literal_frame
from fairlead.plans import loading, reporting, scoring
from fairlead.plans.defaults import SETTINGS
from fairlead.sources import sampling
from fairlead.sources.csv_files import (
    NULL_MARKERS,
    CsvLayout,
    group_files_by_layout,
    read_csv,
    write_csv,
)
from fairlead.sources.demo import DemoData
from fairlead.sources.readers import (
    Catalog,
    CsvFolder,
    ParquetFolder,
    SourceError,
    conform_to_schema,
    load_table,
    load_tables,
)
from fairlead.sources.schemas import KEYED_TABLES, SCHEMAS, WAREHOUSE_TABLES
from fairlead.sources.snapshot import write_snapshot
from fairlead.storage import folders
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    to_multiset,
    make_source_df,
    collect_records,
    stages_run,
    run_reference_sql,
    write_tables,
)


def get_expected_csv_rows(table):
    """Return a table's edge-case rows with CSV null markers replaced by None."""
    rows = make_arrow_table(table, generate_edge_case_tables()[table]).to_pylist()
    return [
        {k: None if v in NULL_MARKERS else v for k, v in row.items()} for row in rows
    ]


def test_source_error_lists_all_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "chats.csv").write_text("chat_id,status,created_at\n")
    (tmp_path / "members.csv").write_text("")
    with pytest.raises(SourceError) as error:
        load_tables(spark, CsvFolder(str(tmp_path)), ["members", "chats", "dim_level"])
    assert error.value.problems == [
        "table members is missing",
        "table chats lacks column member_id",
        "table chats lacks column last_message_at",
        "table dim_level is missing",
    ]


@pytest.fixture(scope="module")
def bare_folder(tmp_path_factory):
    """Write the edge-case tables with only their required columns and return the folder path."""
    folder = tmp_path_factory.mktemp("bare")
    for table, rows in generate_edge_case_tables().items():
        minimal_table = make_arrow_table(table, rows).select(SCHEMAS[table].required())
        pq.write_table(minimal_table, folder / f"{table}.parquet")
    return str(folder)


def test_warehouse_load_has_exactly_six_optional_columns(spark, bare_folder):
    with pytest.raises(SourceError) as error:
        loading.warehouse_load(spark, bare_folder)
    optional_columns = {
        name
        for table in WAREHOUSE_TABLES
        for name in SCHEMAS[table].types.keys() - SCHEMAS[table].required()
        if f"table {table} lacks column {name}" not in error.value.problems
    }
    assert optional_columns == set(
        "group_level gender department country optin_publisher sends".split()
    )


@pytest.mark.parametrize(
    ("column", "jobs"),
    {
        "loaded_at": """weekly_score_history weekly_feed_changes member_upsert message_upsert
            incremental_profile_refresh score_backtest class_transitions calibrated_score_weights
            source_quality_audit consent_history delivery_audit""",
        "arrived_at": """stream_fair_arrivals stream_activity_bursts member_actions signup_funnel
            cohort_retention fair_turnout_forecast reengagement_uplift""",
        "journey_id": """message_upsert registration_attribution journey_performance
            approx_journey_reach click_propensity_model""",
        "topic": "topic_removal_effects approx_topic_overlap",
        "service": "stream_daily_engagement",
        "category": "no_show_model",
        "input_tokens": "approx_chat_quantiles",
        "total_clicks": "typed_campaigns",
    }.items(),
    ids=lambda value: value.split()[0],
)
def test_jobs_report_missing_columns_before_writing(
    spark, bare_folder, monkeypatch, column, jobs
):
    monkeypatch.delattr(folders, "claim")
    for job in jobs.split():
        with pytest.raises(SourceError, match=f"lacks column {column}"):
            plans.jobs()[job](spark, bare_folder)


def test_scoring_runs_with_only_required_columns(spark, bare_folder, odd_folder):
    expected = run_reference_sql("message_rollup", odd_folder)
    assert to_multiset(scoring.message_rollup(spark, bare_folder)) == to_multiset(
        expected
    )
    assert scoring.activate_leads(spark, bare_folder).count() > 0


def test_catalog_table_without_sends_column_yields_no_click_rates(spark):
    campaigns = make_source_df(
        spark, "campaigns", [{"service": "A", "season": "25/26", "sends": "9"}]
    )
    spark.sql("CREATE DATABASE crm")
    campaigns.drop("sends").write.saveAsTable("crm.campaigns")
    assert load_table(spark, Catalog("crm"), "campaigns").dtypes == campaigns.dtypes
    assert reporting.campaign_click_rate(spark, Catalog("crm")).collect() == []


def test_conform_to_schema_casts_natively_typed_columns(spark):
    typed_df = spark.sql(
        """SELECT 15943398D AS member_id, true AS showed_up, 7 AS event_id, '12.0' AS group_size,
                  TIMESTAMP '2026-07-01 10:00:00Z' AS registered_at, '3/4/2026' AS arrived_at"""
    )
    assert to_multiset(
        conform_to_schema(typed_df, "registrations").select(typed_df.columns)
    ) == to_multiset(
        [("15943398", "true", 7, 12, datetime(2026, 7, 1, 10), datetime(2026, 3, 4))]
    )


def test_csv_files_are_unioned_by_column_name(spark, tmp_path):
    table_dir = tmp_path / "export [1] 50%" / "levels.csv"
    table_dir.mkdir(parents=True)
    (table_dir / "a.csv").write_bytes(
        '"code",label\r\n042,"é, ""x""\r\ny"\r\n'.encode("utf-8-sig")
    )
    (table_dir / "b.csv").write_bytes(
        b",label,a.b,code,label\n0,NA,,42.0,\n1,NA,,42.0,x\n,,,,\n"
    )
    (table_dir / "c.csv.gz").write_bytes(gzip.compress(b"code,label\n7, padded "))
    source = CsvFolder(
        str(table_dir.parent),
        table_names={"dim_level": "levels"},
        column_names={"dim_level": {"id": "code"}},
    )
    assert to_multiset(load_table(spark, source, "dim_level")) == to_multiset(
        [
            ("042", 'é, "x"\r\ny'),
            ("42.0", None),
            ("42.0", None),
            (None, None),
            ("7", " padded "),
        ]
    )


def test_long_header_is_not_truncated(spark, tmp_path):
    extra_columns = [f"some_other_long_column_{i}" for i in range(900)] + [
        '"two\nlines"'
    ]
    header = ",".join(["id", *extra_columns, "label"])
    record = "7," + "x," * len(extra_columns) + "last"
    (tmp_path / "dim_level.csv").write_text(f"{header}\n" + f"{record}\n" * 5_000)
    assert len(header) > 20_000
    assert to_multiset(load_table(spark, CsvFolder(str(tmp_path)), "dim_level")) == {
        ("7", "last"): 5_000
    }


def test_header_detection_reads_one_line_per_file(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text("id,label\n" + "7,x\n" * 5_000)
    with stages_run(spark) as stages:
        (files,) = group_files_by_layout(spark, str(tmp_path)).values()
    assert len(files) == sum(stage.inputRecords() for stage in stages) == 3


def test_edge_case_headers_are_grouped_by_layout(spark, tmp_path):
    contents = {
        "bare": b"id,label",
        "blank": b"\nid,label\n",
        "broken": b'id,"a\n\nb\r\nc\nd",label\r\n' + b"7,,x\r\n" * 20,
        "empty": b"",
        "empty.gz": gzip.compress(b""),
        "returns": b"id,label\r7,x\r",
        "stray": b'id,5" disk\n7,x\n',
        "unclosed": b'id,"label\n7,x\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_by_layout = group_files_by_layout(spark, str(tmp_path))
    assert {
        layout: [*map(os.path.basename, files)]
        for layout, files in files_by_layout.items()
    } == {
        CsvLayout(("id", "label"), "\n"): ["bare"],
        CsvLayout(("id", "a\n\nb\r\nc\nd", "label"), "\r\n"): ["broken"],
        CsvLayout(("id", "label"), "\r"): ["returns"],
        CsvLayout(("id", '5" disk'), "\n"): ["stray"],
        CsvLayout(("id", "label\n7,x\n"), "\n"): ["unclosed"],
    }


def test_header_detection_works_with_fixed_split_size(spark, tmp_path, monkeypatch):
    fixed_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.openCostInBytes": "2k",
    }
    conf_class = type(spark.conf)

    def set_with_overrides(conf, key, value, original_set=conf_class.set):
        original_set(conf, key, fixed_conf.get(key, value))

    monkeypatch.setattr(conf_class, "set", set_with_overrides)
    table_dir = tmp_path / "dim_level.csv"
    table_dir.mkdir()
    (table_dir / "large.csv").write_text("id,label\n" + "7,x\n" * 5_000)
    for i in range(20):
        (table_dir / f"{i}.csv").write_text("label,id\ny,8\n")
    loaded_df = load_table(spark, CsvFolder(str(tmp_path)), "dim_level")
    assert to_multiset(loaded_df) == {("7", "x"): 5_000, ("8", "y"): 20}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = 'ab ,"\\\r\n\t#é\0\N{BYTE ORDER MARK}'
    values = [
        "".join(chars)
        for length in range(6)
        for chars in product(characters, repeat=length)
    ]
    folder = str(tmp_path / "a, [b] 5%.csv")
    schema = "first string, last string"
    write_csv(literal_frame(spark, zip(values, values), schema), folder)
    assert to_multiset(read_csv(spark, folder, schema)) == to_multiset(
        [value or None] * 2 for value in values
    )


def test_csv_export_preserves_table_contents(spark, odd_folder, tmp_path):
    fingerprints = loading.csv_folder_load(spark, odd_folder, out=str(tmp_path))
    expected = []
    for table, loaded_df in load_tables(
        spark, CsvFolder(str(tmp_path / "csv_export"))
    ).items():
        rows = get_expected_csv_rows(table)
        assert to_multiset(loaded_df) == to_multiset(rows)
        for column in SCHEMAS[table].columns_of_type("string"):
            values = [row[column] for row in rows if row[column] is not None]
            column_stats = (
                len(rows),
                len(rows) - len(values),
                len(set(values)),
                sum(map(len, values)),
            )
            expected.append((table, column, *column_stats))
    assert to_multiset(fingerprints) == to_multiset(expected)


def test_snapshot_is_capped_deterministic_and_overwritten(spark, odd_folder, tmp_path):
    reversed_tables = {
        table: rows[::-1] for table, rows in generate_edge_case_tables().items()
    }
    target, snapshots = str(tmp_path / "snapshot"), []
    for source in (odd_folder, write_tables(tmp_path / "backwards", reversed_tables)):
        counts = write_snapshot(
            spark, source, target, SETTINGS.season, cap=20
        ).collect()
        for table, _, candidate_count, written_count in counts:
            assert written_count == (20 if table in KEYED_TABLES else candidate_count)
        tables = load_tables(spark, CsvFolder(target))
        snapshots.append({table: to_multiset(df) for table, df in tables.items()})
    assert snapshots[0] == snapshots[1]
    assert all(
        rows <= to_multiset(get_expected_csv_rows(table))
        for table, rows in snapshots[0].items()
    )


def test_skewed_member_does_not_dominate_snapshot(spark, tmp_path):
    members = spark.range(900).selectExpr("string(id) AS key")
    hot_key = members.orderBy(expr("shiftrightunsigned(xxhash64(key), 1)")).first().key
    member_ids = [*map(str, range(900)), *[hot_key] * 100]
    chats = [
        {"chat_id": str(i), "member_id": member_id}
        for i, member_id in enumerate(member_ids * 2)
    ]
    source = write_tables(tmp_path / "in", {"chats": chats})
    target = str(tmp_path / "snapshot")
    write_snapshot(spark, source, target, SETTINGS.season, cap=200)
    counts_by_member = to_multiset(
        load_table(spark, CsvFolder(target), "chats").select("member_id")
    )
    assert counts_by_member.total() == 200
    assert 5 < counts_by_member[hot_key,] < 40


def test_snapshot_refuses_to_overwrite_source(spark, tmp_path):
    with pytest.raises(ValueError, match="its own source"):
        write_snapshot(
            spark, CsvFolder(f"{tmp_path}/"), f"file:{tmp_path}", SETTINGS.season
        )


def test_row_samples_match_fraction_and_are_independent_of_split_size(
    spark, medium_folder
):
    sampled_rows = to_multiset(loading.sample_fraction(spark, medium_folder))
    sample_sizes = Counter(row[0] for row in sampled_rows.elements())
    for table, fraction in sampling.TRIAL_FRACTIONS.items():
        expected = load_table(spark, medium_folder, table).count() * fraction
        assert abs(sample_sizes[table] - expected) < 4 * math.sqrt(expected)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    assert (
        to_multiset(loading.sample_fraction(small_split_session, medium_folder))
        == sampled_rows
    )


def test_sample_rows_supports_non_file_sources(spark):
    samples = sampling.sample_rows(
        {"copies": spark.range(10_000).selectExpr("1")}, {"copies": 0.1}
    )
    assert 850 < samples["copies"].count() < 1_150


def test_sample_is_independent_of_format_and_partitioning(spark, tmp_path):
    df = spark.range(5_000).selectExpr("string(id % 4000) AS id", "'x' AS label")
    write_csv(df.repartition(3), str(tmp_path / "dim_level.csv"))
    loaded_df = load_table(spark, CsvFolder(str(tmp_path)), "dim_level")
    samples = sampling.sample_rows({"a": df, "b": loaded_df}, {"a": 0.2, "b": 0.2})
    assert to_multiset(samples["a"]) == to_multiset(samples["b"]) <= to_multiset(df)
    assert 900 < samples["a"].count() < 1_100


def test_member_sampling_preserves_scores(spark, odd_folder):
    sample = sampling.SampledSource(ParquetFolder(odd_folder), sampling.sample_members)
    sampled_scores, all_scores = (
        to_multiset(scoring.score_profiles(spark, source))
        for source in (sample, odd_folder)
    )
    assert sampled_scores < all_scores
    assert 0.15 < len(sampled_scores) / len(all_scores) < 0.45


def test_demo_data_is_consistent_and_deterministic(spark):
    demo = DemoData(SETTINGS, members=2_000)
    tables = load_tables(spark, demo, WAREHOUSE_TABLES)
    assert to_multiset(tables["chats"]) == to_multiset(load_table(spark, demo, "chats"))
    assert to_multiset(tables["chats"]) != to_multiset(
        load_table(spark, DemoData(SETTINGS, 2_000, 1), "chats")
    )
    for audit in collect_records(loading.source_quality_audit(spark, demo)):
        assert audit["row_count"] > 0
        assert (
            audit["orphan_rows"] == audit["repeated_rows"] == audit["future_times"] == 0
        )
    funnel = reporting.compliance_funnel(spark, demo).first()
    assert funnel.no_consent / funnel.profiles == pytest.approx(0.42, abs=0.04)
    assert min(funnel.kept, funnel.minor, funnel.inactive) > 0
