"""Tests for reports on a small set of synthetic leads, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from fairlead.analytics.score_checks import count_class_transitions
from fairlead.operators.frames import literal_frame
from fairlead.plans import publishing
from fairlead.plans.defaults import SETTINGS
from fairlead.products.sales_lists import sellable_leads
from fairlead.reports import leads as lead_reports
from fairlead.reports import population, selections
from fairlead.reports.selections import Selection
from tests.support import to_multiset, make_source_df, write_tables

COLUMNS = """
    member_id string, lead_class string, composite_score double, region string, level_label string,
    recency_bucket string, no_show boolean, life_moment string"""

# Rounding ties: the scores sum to 402 (mean 50.25), and 1/8 and 3/8 of the leads are 12.5% and 37.5%.
LEADS = [
    ("1", "A", 90.0, "Nord", "BTS", "0-7d", True, "coaching"),
    ("9", "B", 60.7, "Nord", "Master", "0-7d", False, "coaching"),
    ("10", "B", 60.7, "Est", "Master", "8-30d", True, "financial_entry"),
    ("4", "C", 50.2, "Est", "BTS", None, False, "financial_entry"),
    ("5", "C", 45.0, "—", "", "365d+", False, "undifferentiated"),
    ("6", "C", 40.0, "—", "", "365d+", False, "undifferentiated"),
    ("7", "C", 35.4, "—", "—", "365d+", False, "undifferentiated"),
    ("8", "C", 20.0, None, "Licence", "8-30d", True, "undifferentiated"),
]
VIEWS = {
    "all": Selection(),
    "absent": Selection(no_show=True),
    "blank": Selection(region="—"),
    "none": Selection(lead_class="A", region="Est"),
}


@pytest.fixture
def leads(spark):
    return literal_frame(spark, LEADS, COLUMNS)


def test_kpis_round_percentages_half_up_and_means_half_even(leads):
    assert to_multiset(selections.kpis(leads, VIEWS)) == to_multiset(
        [
            ("all", 8, 1, 13, 3, 38, 50.2),
            ("absent", 3, 1, 33, 3, 100, 56.9),
            ("blank", 3, 0, 0, 0, 0, 40.1),
            ("none", 0, 0, 0, 0, 0, None),
        ]
    )


def test_distributions_zero_fill_classes_and_buckets_but_not_life_moments(leads):
    expected_counts = {
        "class": {"A": 0, "B": 1, "C": 1},
        "recency": {"0-7d": 0, "8-30d": 1, "31-90d": 0, "91-365d": 0, "365d+": 1},
        "life_moment": {"financial_entry": 2},
    }
    assert to_multiset(
        selections.distributions(leads, {"east": Selection(region="Est")})
    ) == to_multiset(
        ("east", chart, *item)
        for chart, counts in expected_counts.items()
        for item in counts.items()
    )


def test_region_scores_breaks_top_k_ties_by_region_name(leads):
    east = ("all", 1, "Est", 2, 55.4)
    north = ("all", 2, "Nord", 2, 75.4)
    assert to_multiset(selections.region_scores(leads, VIEWS)) == to_multiset(
        [east, north]
    )
    assert to_multiset(selections.region_scores(leads, VIEWS, k=1)) == to_multiset(
        [east]
    )


def test_noshow_by_level_breaks_top_k_ties_by_level_label(leads):
    assert to_multiset(selections.noshow_by_level(leads, VIEWS, k=2)) == to_multiset(
        [
            ("all", 1, "BTS", 2, 1, 50.0),
            ("all", 2, "Master", 2, 1, 50.0),
            ("absent", 1, "BTS", 1, 1, 100.0),
            ("absent", 2, "Licence", 1, 1, 100.0),
        ]
    )


def test_insights_default_to_null(leads):
    assert to_multiset(selections.insights(leads, VIEWS)) == to_multiset(
        [
            ("all", "Est", 2, 55.4, "BTS", 2, 1, 50),
            ("absent", "Est", 1, 60.7, "BTS", 1, 1, 100),
            ("blank", *[None] * 7),
        ]
    )


def test_top_leads_breaks_ties_by_member_id_string_descending(leads):
    expected_ids = {"all": ["1", "9"], "absent": ["1", "10"], "blank": ["5", "6"]}
    actual_df = selections.top_leads(leads, VIEWS, k=2).select(
        "selection", "position", "member_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        (view, *row)
        for view in expected_ids
        for row in enumerate(expected_ids[view], 1)
    )


def test_life_moments_are_ranked_by_count_then_name(leads):
    assert to_multiset(lead_reports.segment_distribution(leads)) == to_multiset(
        [
            (1, "undifferentiated", 4, 0.5),
            (2, "coaching", 2, 0.25),
            (3, "financial_entry", 2, 0.25),
        ]
    )


def test_facet_cube_distinguishes_subtotals_from_null_values(leads):
    cube = lead_reports.facet_cube(leads.filter("no_show"))
    assert cube.count() == 2 + 28 * 3 + 2 * 2
    assert to_multiset(cube.filter("facets IN ('00000', '01000')")) == to_multiset(
        [
            ("00000", None, None, None, None, None, 3, 1, 3, 56.9),
            ("01000", None, "Nord", None, None, None, 1, 1, 1, 90.0),
            ("01000", None, "Est", None, None, None, 1, 0, 1, 60.7),
            ("01000", None, None, None, None, None, 1, 0, 1, 20.0),
        ]
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([10.0, 20.0, 20.01, 50.01], (4, 25.0, 17.32, 10.0, 17.5, 20.0, 27.51, 50.01)),
        ([0.01, 0.02], (2, 0.02, 0.01, 0.01, 0.01, 0.02, 0.02, 0.02)),
        ([7.0], (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)),
        ([], (0, *[None] * 7)),
    ],
)
def test_score_summary_rounds_half_even(spark, scores, expected):
    scores_df = literal_frame(spark, zip(scores), "composite_score double")
    assert population.score_summary(scores_df).collect() == [expected]


def test_sellable_leads_deduplicates_people_and_excludes_any_with_an_unsubscribed_account(
    spark,
):
    schema = (
        "member_id string, lead_order bigint, lead_class string, composite_score double"
    )
    ranked_leads = [
        ("a2", 1, "A", 9.0),
        ("b1", 2, "B", 8.0),
        ("a1", 3, "C", 7.0),
        ("c1", 4, "C", 6.0),
    ]
    accounts = [
        (member_id, member_id[0]) for member_id in ("a1", "a2", "b1", "b2", "c1", "d1")
    ]
    sellable_df = sellable_leads(
        literal_frame(spark, ranked_leads, schema),
        literal_frame(spark, accounts, "member_id string, group_id string"),
        make_source_df(
            spark, "messages", [{"member_id": "b2", "unsubscribed": "true"}]
        ),
    )
    assert to_multiset(sellable_df) == to_multiset(
        [("a2", 1, "A", 9.0, 1), ("c1", 4, "C", 6.0, 0)]
    )


def test_coming_of_age_counts_minors_up_to_90_days_ahead_inclusive(spark, tmp_path):
    def make_member(**time_to_adulthood):
        birth_date = (
            SETTINGS.as_of - timedelta(days=6575) + timedelta(**time_to_adulthood)
        )
        return {
            "member_id": str(birth_date),
            "birth_date": str(birth_date),
            "consent": "true",
        }

    members = [
        make_member(),
        make_member(seconds=1),
        make_member(days=90),
        make_member(days=90, seconds=1),
    ]
    members.append({**make_member(days=5), "consent": "false"})
    source = write_tables(tmp_path, {"members": members, "registrations": members})
    assert to_multiset(publishing.coming_of_age(spark, source)) == to_multiset(
        [
            (date(2026, 5, 4), "undifferentiated", 1),
            (date(2026, 8, 2), "undifferentiated", 1),
        ]
    )


def test_class_transitions_count_missing_week_as_exit_and_reentry(spark):
    week1, week2, week3 = weeks = [datetime(2026, 1, day) for day in (5, 12, 19)]
    history = [
        (week1, "1", "A"),
        (week3, "1", "B"),
        *((week, "2", "C") for week in weeks),
    ]
    history_df = literal_frame(
        spark, history, "as_of timestamp_ntz, member_id string, lead_class string"
    )
    assert to_multiset(count_class_transitions(history_df, weeks)) == to_multiset(
        [
            (week2, "A", None, 1),
            (week2, "C", "C", 1),
            (week3, None, "B", 1),
            (week3, "C", "C", 1),
        ]
    )
