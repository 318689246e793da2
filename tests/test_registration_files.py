"""Tests for raw registration CSV ingestion. Records are synthetic, many deliberately malformed."""

import csv
import io
from datetime import datetime

from fairlead.plans.loading import registration_csv_ingest
from fairlead.sources.csv_files import NULL_MARKERS
from fairlead.sources.readers import load_table
from fairlead.sources.registration_files import (
    COLUMNS,
    RegistrationIngestor,
    parse_records,
)
from tests.support import to_multiset, make_source_df, collect_records

HEADER = ",".join(COLUMNS)
VALID_LINE = "R1, 42.0,25/26,Lys,F1,TRUE,25/04/2026,BTS,,NA,web"


def make_registration_csv_df(spark, **lines_by_file):
    rows = [
        {"file_name": file_name, "record_no": record_no, "record_text": line}
        for file_name, lines in lines_by_file.items()
        for record_no, line in enumerate(lines)
        if line is not None
    ]
    return make_source_df(spark, "registration_csv", rows)


def test_fields_are_mapped_by_header_name_and_cast(spark):
    quoted_names = [f'"{name}"' for name in reversed(COLUMNS) if name != "group_level"]
    long_text = 'say ""hi"",\n' * 20_000
    edge_case_lines = [
        "\N{BYTE ORDER MARK}" + ",".join([*quoted_names, "extra"]),
        f'"null","{long_text}",a\\,never,, F2 ,"""",,nan,"R2",ignored',
    ]
    parsed_df = parse_records(
        make_registration_csv_df(
            spark, usual=[HEADER, VALID_LINE], other=edge_case_lines
        )
    )
    unescaped_text = long_text.replace('""', '"')
    registered_at = datetime(2026, 4, 25)
    assert to_multiset(parsed_df.select(*COLUMNS)) == to_multiset(
        [
            (
                "R1",
                "42",
                "25/26",
                "Lys",
                "F1",
                True,
                registered_at,
                "BTS",
                None,
                None,
                "web",
            ),
            (
                "R2",
                None,
                None,
                '"',
                " F2 ",
                False,
                None,
                "a\\",
                None,
                unescaped_text,
                None,
            ),
        ]
    )


def test_malformed_files_and_records_have_rejection_reason_and_null_values(spark):
    malformed_cities = ['"Lys', 'L"ys', '"Lys"x', ' "Lys"', "L\nys"]
    parsed_df = parse_records(
        make_registration_csv_df(
            spark,
            headless=[None, VALID_LINE],
            twice=[f"{HEADER},city", VALID_LINE],
            lacking=[HEADER.replace("member_id", "Member_id"), VALID_LINE],
            torn=[f'{HEADER},"extra', VALID_LINE],
            good=[
                HEADER,
                "",
                f"{VALID_LINE},",
                *(VALID_LINE.replace("Lys", c) for c in malformed_cities),
            ],
        )
    )
    assert to_multiset(parsed_df.select("outcome", "reason")) == {
        ("bad_file", "no header"): 1,
        ("bad_file", "header repeats a name"): 1,
        ("bad_file", "header lacks member_id"): 1,
        ("bad_file", "header has broken quoting"): 1,
        ("bad_record", "1 fields instead of 11"): 1,
        ("bad_record", "12 fields instead of 11"): 1,
        ("bad_record", "broken quoting"): len(malformed_cities),
    }
    assert set(to_multiset(parsed_df.select(*COLUMNS))) == {(None,) * len(COLUMNS)}


def test_reingestion_adds_only_new_records(spark, tmp_path):
    ingestor = RegistrationIngestor(spark, str(tmp_path))
    initial_lines = [HEADER, VALID_LINE, VALID_LINE, "torn"]
    ingestor.ingest(make_registration_csv_df(spark, a=initial_lines))
    ingestor.ingest(
        make_registration_csv_df(spark, a=initial_lines, b=[HEADER, VALID_LINE])
    )
    loaded_df = ingestor.loaded().select("file_name", "record_no")
    assert to_multiset(loaded_df) == to_multiset([("a", 1), ("a", 2), ("b", 1)])
    assert to_multiset(ingestor.rejected()) == to_multiset(
        [("a", 3, "bad_record", "1 fields instead of 11", "torn")]
    )


def test_parsing_matches_strict_csv_reader(spark, medium_folder):
    def parse_fields(text):
        try:
            return next(
                csv.reader(io.StringIO(text.lstrip("\N{BYTE ORDER MARK}")), strict=True)
            )
        except csv.Error:
            return []

    raw_rows = load_table(spark, medium_folder, "registration_csv").collect()
    parsed = {
        (file_name, record_no): parse_fields(text)
        for file_name, record_no, text in raw_rows
    }
    results = collect_records(registration_csv_ingest(spark, medium_folder))
    assert len(results) == sum(record_no > 0 for _, record_no in parsed)
    for row in results:
        header, values = (
            parsed[row["file_name"], 0],
            parsed[row["file_name"], row["record_no"]],
        )
        if not set(COLUMNS) <= {*header, "group_level"}:
            assert row["outcome"] == "bad_file"
        elif len(values) != len(header):
            assert row["outcome"] == "bad_record"
        else:
            expected = {
                name: value
                for name, value in zip(header, values)
                if value not in NULL_MARKERS
            }
            text_columns = set(COLUMNS) - {"member_id", "showed_up", "registered_at"}
            assert {name: row[name] for name in text_columns} == {
                name: expected.get(name) for name in text_columns
            }
