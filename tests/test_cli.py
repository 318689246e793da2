"""Test that the CLI passes its options to the jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fairlead import plans
from fairlead.cli import main
from tests.support import to_multiset, run_reference_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(plans.jobs()) <= set(capsys.readouterr().out.split())


def test_applies_as_of_time_contact_rules_and_filters(spark, odd_folder, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--as-of",
        "2026-05-04T14:00+02:00",
        "--require-age",
        "--attended",
        "--save",
        output_path,
    ]
    assert main(["select_leads", "--parquet", odd_folder, *options]) == 0
    assert to_multiset(
        spark.read.parquet(output_path).select("member_id", "composite_score")
    ) == to_multiset(
        (lead["member_id"], lead["composite_score"])
        for lead in run_reference_sql("activate_leads", odd_folder)
        if lead["estimated_age"] is not None and not lead["no_show"]
    )


def test_reads_exports_with_mapped_table_and_column_names(tmp_path, capsys):
    # A synthetic export with one assistant session.
    csv_content = "id,member_id,status,created_at,last_message_at\n1,,,1/6/2026,"
    (tmp_path / "talks.csv").write_text(csv_content)
    name_mapping = {
        "table_names": {"chats": "talks"},
        "column_names": {"chats": {"chat_id": "id"}},
    }
    (tmp_path / "names.json").write_text(json.dumps(name_mapping))
    main(
        [
            "weekly_chats",
            "--csv",
            str(tmp_path),
            "--names",
            str(tmp_path / "names.json"),
        ]
    )
    assert "2026-01-05/2026-01-11" in capsys.readouterr().out


def test_example_mapping_loads_tables_with_french_headers(spark, odd_folder, tmp_path):
    mapping_path = Path(__file__).parents[1] / "examples" / "french_headers.json"
    for table, headers in json.loads(mapping_path.read_text())["column_names"].items():
        arrow_table = pq.read_table(Path(odd_folder, f"{table}.parquet"))
        pq.write_table(
            arrow_table.rename_columns(headers), tmp_path / f"{table}.parquet"
        )
    output_path = str(tmp_path / "result")
    options = [
        "--names",
        str(mapping_path),
        "--as-of",
        "2026-05-04T12:00",
        "--save",
        output_path,
    ]
    main(["activate_leads", "--parquet", str(tmp_path), *options])
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        run_reference_sql("activate_leads", odd_folder)
    )


def test_runs_job_on_sampled_demo_data(capsys):
    assert main(["noshow_by_level", "--demo", "2000", "--sample", "rows"]) == 0
    assert "Terminale" in capsys.readouterr().out


def test_incomplete_source_fails_with_validation_errors(tmp_path, capsys):
    assert main(["message_rollup", "--parquet", str(tmp_path)]) == 1
    assert "table messages is missing" in capsys.readouterr().err
