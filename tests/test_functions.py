"""Test parsing of dirty values, date arithmetic and rounding."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from fairlead.functions import numbers, text, times
from fairlead.operators.frames import literal_frame
from tests.support import evaluate_expression

NOON = datetime(2026, 5, 4, 12)


def assert_evaluates_to(spark, expression, expected, data_type="string"):
    assert evaluate_expression(spark, expression, expected, data_type) == expected


def test_normalizes_and_validates_keys(spark):
    expected = {
        "42": "42",
        " 42.0 ": "42",
        "\t42\N{NO-BREAK SPACE}\n": "42",
        "42.00": "42.00",
        "042": "042",
        "42.0.0": "42.0",
        "42 .0": "42 ",
        "4\n2": "4\n2",
        "USR7.0": "USR7",
        "NaN": "NaN",
        "nancy": "nancy",
        "nan": None,
        " None.0": None,
        ".0": None,
        " ": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, text.clean_key("x"), expected)
    assert_evaluates_to(
        spark,
        text.has_key("x"),
        {raw: key is not None for raw, key in expected.items()},
    )


def test_clean_key_and_strip_trim_same_whitespace(spark):
    expected = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    expected["\N{ZERO WIDTH SPACE}a"] = "\N{ZERO WIDTH SPACE}a"
    assert_evaluates_to(spark, text.strip("x"), expected)
    assert_evaluates_to(spark, text.clean_key("x"), expected)


def test_parse_flag_accepts_only_case_insensitive_true(spark):
    expected = {
        "true": True,
        "tRUE": True,
        " true": False,
        "1": False,
        "yes": False,
        None: False,
    }
    assert_evaluates_to(spark, text.parse_flag("x"), expected)


def test_keyword_matching_is_literal_and_accent_sensitive(spark):
    expected = {
        "BAC+1 tremplin": True,
        "bacc1": False,
        "LYCÉE": True,
        "lycee": False,
        None: None,
    }
    assert_evaluates_to(
        spark, text.contains_any_keyword("x", ["bac+1", "lycée"]), expected
    )


def test_folder_names_are_path_safe_and_unique(spark):
    values = ["F25-01", "25/26", "25 26", "", "..", "é", "x" * 500, "x" * 501]
    folder_names = evaluate_expression(spark, text.to_folder_name("x"), values)
    assert folder_names["F25-01"] == "F25-01"
    assert len(set(folder_names.values())) == len(values)
    assert all(
        name.isascii() and "/" not in name and len(name) < 99
        for name in folder_names.values()
    )


def test_parse_time_with_default_formats(spark):
    valid_cases = {
        "2026-03-04": datetime(2026, 3, 4),
        " 2026-03-04\n": datetime(2026, 3, 4),
        "03/04/2026": datetime(2026, 3, 4),
        "25/4/2026": datetime(2026, 4, 25),
        "2026/3/4": datetime(2026, 3, 4),
        "2026-03-29 02:30:00": datetime(2026, 3, 29, 2, 30),
        "2026-03-04 10:00:00 UTC": datetime(2026, 3, 4, 10),
        "2026-03-04T10:00:00.1234567Z": datetime(2026, 3, 4, 10, 0, 0, 123456),
        "2026-03-04T01:00:00+02:00": datetime(2026, 3, 3, 23),
        "2026-03-04T23:00:00-01:30": datetime(2026, 3, 5, 0, 30),
    }
    invalid_inputs = [
        None,
        "",
        "soon",
        "2026",
        "2026-3-4",
        "2026-02-30",
        "2/30/2026",
        "13/13/2026",
        "0000-01-01",
        "2026-03-04 10:00",
        "2026-03-04 24:00:00",
        "2026-03-04Z",
        "3/4/2026 10:00:00",
        "2026-03-04T10:00:00+99:00",
    ]
    assert_evaluates_to(
        spark, times.parse_time("x"), {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_parse_time_with_custom_formats(spark):
    expected = {
        "2010-04-03 10:00": datetime(2010, 4, 3, 10),
        "3.4.2010": datetime(2010, 4, 3),
        "3/4/2010": datetime(2010, 4, 3),
        "4/13/2010": datetime(2010, 4, 13),
        "20100403": datetime(2010, 4, 3),
        **dict.fromkeys(
            ["2010-04-03", "2010-04-03 24:00", "2010-4-3 10:00", "3,4,2010", "1.1.10"]
        ),
    }
    formats = ["yyyy-MM-dd HH:mm", "d.M.yyyy", "d/M/yyyy", "M/d/yyyy", "yyyyMMdd"]
    assert_evaluates_to(spark, times.parse_time("x", formats), expected)
    with pytest.raises(ValueError, match="must have yyyy"):
        times.parse_time("x", ["d.M.yy"])


def test_parse_number(spark):
    valid_cases = {
        "12": 12,
        " 12.0\t": 12,
        "-1": -1,
        "+.5": 0.5,
        "3.": 3,
        "1.2e+01": 12,
    }
    invalid_inputs = [
        None,
        "",
        "12,0",
        "12 env.",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
    ]
    assert_evaluates_to(
        spark,
        numbers.parse_number("x"),
        {**valid_cases, **dict.fromkeys(invalid_inputs, 0)},
    )


def test_elapsed_days_floors_to_24_hour_periods(spark):
    microsecond = timedelta(microseconds=1)
    expected = {
        NOON: 0,
        NOON + microsecond: -1,
        NOON - timedelta(days=1) + microsecond: 0,
        NOON - timedelta(days=60): 60,
        NOON - timedelta(days=46_000) + microsecond: 45_999,
        None: None,
    }
    assert_evaluates_to(spark, times.elapsed_days("x", NOON), expected, "timestamp_ntz")


def test_weeks_run_from_monday_to_sunday(spark):
    expected = {
        datetime(2026, 1, 4, 23, 59): "2025-12-29/2026-01-04",
        datetime(2026, 1, 5): "2026-01-05/2026-01-11",
        None: None,
    }
    assert_evaluates_to(spark, times.week_label("x"), expected, "timestamp_ntz")


def test_time_buckets_have_equal_width_across_epoch(spark):
    expected = {
        datetime(1969, 12, 31, 23): -1,
        datetime(1970, 1, 2, 23): 0,
        datetime(1970, 1, 3): 1,
    }
    assert_evaluates_to(
        spark, times.time_bucket("x", hours=48), expected, "timestamp_ntz"
    )


def test_scores_are_clamped_and_rounded_in_double_precision(spark):
    expected = {
        0.125: 0.12,
        0.545: 0.55,
        1.005: 1.0,
        1.015: 1.01,
        -3.0: 0.0,
        float("inf"): 100.0,
    }
    assert_evaluates_to(spark, numbers.clamp_score(col("x")), expected, "double")


def test_percentages(spark):
    assert_evaluates_to(
        spark, numbers.whole_percent(lit(1), "x"), {8: 13, 200: 1, 0: 0}, "int"
    )
    assert_evaluates_to(
        spark, numbers.percent(lit(1), "x"), {16: 6.2, 3: 33.3, 0: None}, "int"
    )


def test_mean_score_rounds_half_to_even(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 60.24), ("b", 60.26)]
    scores_df = literal_frame(spark, rows, "group string, score double")
    means_df = scores_df.groupBy("group").agg(numbers.mean_score("score"))
    assert dict(means_df.collect()) == {"a": 0.2, "b": 60.2}
