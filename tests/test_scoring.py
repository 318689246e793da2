"""Tests for the scoring rules using worked examples. All contact data is synthetic."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, count_if, struct

from fairlead import plans
from fairlead.config import ContactRules, ScoreRules, Settings, Weights, get_season
from fairlead.operators import ranking
from fairlead.operators.frames import literal_frame
from fairlead.plans.defaults import SETTINGS
from fairlead.scoring import classes, scores, segments
from fairlead.scoring.accounts import current_accounts
from fairlead.scoring.eligibility import with_eligibility
from fairlead.scoring.leads import rank_leads, scored_profiles
from fairlead.scoring.profiles import level_label
from fairlead.sources.readers import load_tables
from tests.support import (
    to_multiset,
    evaluate_expression,
    make_source_df,
    get_physical_plan,
    collect_records,
    run_reference_sql,
    write_tables,
)

AS_OF = SETTINGS.as_of
RULES = ScoreRules()


def days_ago(days):
    return None if days is None else AS_OF - timedelta(days=days)


def evaluate_by_idle_days(spark, expression, idle_days):
    schema = "days int, last_interaction_at timestamp_ntz"
    df = literal_frame(spark, [(days, days_ago(days)) for days in idle_days], schema)
    return dict(df.select("days", expression).collect())


def test_freshness(spark):
    expected = {-3: 100, 0: 100, 7: 90.03, 30: 63.76, 46: 50.16, 365: 0.42, None: 0.42}
    assert (
        evaluate_by_idle_days(spark, scores.freshness(AS_OF, RULES), expected)
        == expected
    )


def test_recency_buckets(spark):
    expected = {
        -1: None,
        0: "0-7d",
        7: "0-7d",
        8: "8-30d",
        31: "31-90d",
        365: "91-365d",
        366: "365d+",
        100_000: None,
        None: "365d+",
    }
    assert (
        evaluate_by_idle_days(spark, segments.recency_bucket(AS_OF), expected)
        == expected
    )


def test_level_labels(spark):
    expected = {
        "Terminale;Première": "Terminale",
        " BTS¤option": "BTS",
        "(Vide)": "",
        None: "",
    }
    assert evaluate_expression(spark, level_label("x"), expected) == expected


@pytest.fixture(scope="module")
def worked_tables(spark, tmp_path_factory):
    account = {
        "member_id": "1.0",
        "email": "a@b.test",
        "phone": "+999 1",
        "region": "Nord",
        "birth_date": "2000-01-01",
        "level_id": "3",
        "domain_id": "4",
        "consent": "true",
        "optin_housing": "true",
    }
    tables = {
        "members": [
            account,
            account,
            {"member_id": "never registered", "consent": "true"},
        ],
        "registrations": [
            {"member_id": "1", "registration_id": "R1", "showed_up": "True"},
            {"member_id": "2", "registration_id": "R2", "registered_at": days_ago(30)},
            {"member_id": "2", "group_level": "BTS"},
        ],
        "messages": [
            {
                "member_id": " 1",
                "season": "25/26",
                "clicked": "true",
                "sent_at": days_ago(7),
            },
            {
                "member_id": "1",
                "season": "24/25",
                "opened": "true",
                "sent_at": days_ago(0),
            },
        ],
        "chats": [{"member_id": "1", "chat_id": "C1"}],
        "dim_level": [{"id": "3", "label": "Master"}],
        "dim_domain": [{"id": "4.0", "label": "Banque"}],
    }
    return load_tables(spark, write_tables(tmp_path_factory.mktemp("worked"), tables))


def test_scores_match_worked_example(worked_tables):
    scored_df = scored_profiles(worked_tables, SETTINGS)
    assert to_multiset(
        scored_df.select("member_id", *scores.SCORES, "life_moment", "eligible")
    ) == to_multiset(
        [
            ("1", 90.03, 27.75, 100.0, 64.0, "financial_entry", True),
            ("2", 63.76, 9.97, 20.0, 30.8, "orientation_decision", False),
        ]
    )


def test_custom_rules_change_composite_scores(worked_tables):
    def compute_composite_scores(points):
        rules = ScoreRules(Weights(0, 1, 0), intent_points={"chatbot_sessions": points})
        scored_df = scored_profiles(worked_tables, replace(SETTINGS, scoring=rules))
        return dict(scored_df.select("member_id", "composite_score").collect())

    assert compute_composite_scores(200) == {"1": 76.16, "2": 0}
    assert compute_composite_scores(62) == {"1": 30.04, "2": 0}


@pytest.mark.parametrize("lenient", [True, False])
def test_contact_eligibility(spark, lenient):
    cases = {
        "just 18": ({"birth_date": str(days_ago(6575))}, True),
        "a day short": ({"birth_date": str(days_ago(6574))}, False),
        "minor, day first": ({"birth_date": "25/04/2010"}, False),
        "minor, with a zone": ({"birth_date": "2010-04-03 00:00:00 UTC"}, False),
        "unreadable age": ({"birth_date": "unknown"}, lenient),
        "no status": ({"status": None}, lenient),
        "status in lower case": ({"status": "toujours inscrit"}, False),
        "padded consent": ({"consent": " TRUE "}, True),
        "numeric consent": ({"consent": "1"}, False),
    }
    defaults = {
        "birth_date": "2000-01-01",
        "status": " Toujours inscrit ",
        "consent": "true",
    }
    members = [
        {"member_id": name, **defaults, **overrides}
        for name, (overrides, _) in cases.items()
    ]
    rules = ContactRules(allow_unknown_age=lenient, allow_unknown_status=lenient)
    result_df = with_eligibility(
        current_accounts(make_source_df(spark, "members", members)), AS_OF, rules
    )
    expected = {name: eligible for name, (_, eligible) in cases.items()}
    assert dict(result_df.select("member_id", "eligible").collect()) == expected


def test_current_accounts_keeps_latest_version_and_prefers_no_consent_on_tie(spark):
    versions = [
        {"member_id": "1", "created_at": None, "region": "undated"},
        {"member_id": "1", "created_at": days_ago(9), "region": "older"},
        {
            "member_id": "1",
            "created_at": days_ago(1),
            "region": "agreed",
            "consent": "true",
        },
        {
            "member_id": "1",
            "created_at": days_ago(1),
            "region": "refused",
            "consent": "false",
        },
    ]
    assert to_multiset(
        current_accounts(make_source_df(spark, "members", versions)).select("region")
    ) == {("refused",): 1}


def test_class_sizes_from_ranking_and_formula_match(spark):
    expected = {
        1: (0, 0, 1),
        2: (1, 0, 1),
        3: (1, 0, 2),
        10: (2, 3, 5),
        20: (3, 6, 11),
        21: (3, 6, 12),
        100: (15, 30, 55),
    }
    populations_df = literal_frame(spark, zip(expected), "n bigint")
    tied_df = populations_df.selectExpr(
        "n", "explode(sequence(1, n)) member_id", "1D composite_score"
    )
    ranked_df = classes.with_classes(tied_df, RULES, by=["n"])
    counts_df = ranked_df.groupBy("n").agg(
        *(count_if(col("lead_class") == c) for c in "ABC")
    )
    assert to_multiset(counts_df) == to_multiset(
        (n, *sizes) for n, sizes in expected.items()
    )

    sizes_expr = struct(*classes.class_sizes("x", RULES).values())
    assert evaluate_expression(spark, sizes_expr, [0, *expected], "bigint") == {
        0: (0, 0, 0),
        **expected,
    }


@pytest.mark.parametrize(
    ("size", "distinct_scores"), [(1, 1), (21, 21), (3_000, 2), (3_000, 700)]
)
def test_lead_class_matches_ranked_classes_without_sorting(
    spark, monkeypatch, size, distinct_scores
):
    monkeypatch.setattr(ranking, "SELECTION_SAMPLE", 200)
    score_expr = f"id % {distinct_scores} / 100D AS composite_score"
    scored_df = spark.range(size).selectExpr("string(id) AS member_id", score_expr)
    unsorted_df = scored_df.select("member_id", classes.lead_class(scored_df, RULES))
    ranked_df = classes.with_classes(scored_df, RULES).select("member_id", "lead_class")
    assert to_multiset(unsorted_df) == to_multiset(ranked_df)
    assert "Exchange" not in get_physical_plan(unsorted_df)


@pytest.mark.parametrize(
    ("column", "first"), [("registration_id", "BTS"), ("registered_at", "CAP")]
)
def test_first_registration_uses_configured_sort_column(spark, tmp_path, column, first):
    registrations = [
        {"member_id": "1", "registration_id": "R1", "level": "BTS"},
        {
            "member_id": "1",
            "registration_id": "R2",
            "level": "DUT",
            "registered_at": days_ago(1),
        },
        {"member_id": "1", "level": "CAP", "registered_at": days_ago(2)},
    ]
    source = write_tables(tmp_path, {"registrations": registrations})
    for job in ("build_profiles", "incremental_profile_refresh"):
        profiles_df = plans.jobs()[job](
            spark, source, replace(SETTINGS, first_values_by=column)
        )
        assert profiles_df.first().level_label == first


@pytest.mark.usefixtures("no_shortcuts")
def test_lead_order_is_independent_of_partitioning(spark, odd_folder):
    tables = {
        name: df.repartition(5) for name, df in load_tables(spark, odd_folder).items()
    }
    expected = sorted(
        run_reference_sql("activate_leads", odd_folder),
        key=lambda lead: lead["lead_order"],
    )
    leads_df = rank_leads(
        scored_profiles(tables, SETTINGS), SETTINGS, list(expected[0])
    )
    assert collect_records(leads_df) == expected


def test_scores_cast_to_string_with_at_most_two_decimals(spark):
    formatted = dict(
        spark.range(10_001).selectExpr("id", "string(id / 100D)").collect()
    )
    assert formatted == {
        hundredths: str(hundredths / 100) for hundredths in range(10_001)
    }


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="add up to 1"):
        Weights(0.5, 0.5, 0.5)
    with pytest.raises(ValueError, match="rising"):
        ScoreRules(class_cuts=(85, 55))
    with pytest.raises(ValueError, match="without a zone"):
        Settings(datetime.now(timezone.utc), "25/26")


def test_season_starts_in_september():
    assert [get_season(datetime(2026, month, 1)) for month in (8, 9)] == [
        "25/26",
        "26/27",
    ]
