"""Boundary tests for analytics jobs, using synthetic member events at and adjacent to each cutoff."""

from datetime import date, datetime, timedelta

import pytest

from fairlead.plans import analysing
from tests.support import to_multiset, write_tables

START = datetime(2026, 1, 31, 12)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(hours=168)


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job, **tables):
        return to_multiset(job(spark, write_tables(tmp_path, tables)))

    return run_job


def make_signup(member_id, registered_at, **extra_fields):
    return {"member_id": member_id, "registered_at": registered_at, **extra_fields}


def click(member_id, sent_at, journey_id=None):
    return {
        "member_id": member_id,
        "sent_at": sent_at,
        "clicked": "true",
        "journey_id": journey_id,
    }


def test_attribution_window_is_168_hours_inclusive(result):
    clicks = [
        click("edge", START - WEEK, 1),
        *(
            click("outside", sent_at, 2)
            for sent_at in (START - WEEK - TICK, START + TICK)
        ),
        *(click("tie", START, journey_id) for journey_id in (None, 5, 4)),
        click("tie", START - TICK, 3),
    ]
    signups = [
        make_signup(member_id, START) for member_id in ("edge", "outside", "tie", "tie")
    ]
    attributions = result(
        analysing.registration_attribution, registrations=signups, messages=clicks
    )
    assert attributions == to_multiset(
        [
            ("edge", START, START - WEEK, 1),
            ("outside", START, None, None),
            ("tie", START, START, 4),
        ]
    )


def test_contact_pressure_window_is_168_hours_exclusive(result):
    send_times = {
        "apart": [START, START + WEEK],
        "within": [START, START + WEEK - TICK, START + 3 * WEEK, START + 3 * WEEK],
    }
    sends = [
        {"member_id": member_id, "message_id": str(i), "sent_at": sent_at}
        for member_id in send_times
        for i, sent_at in enumerate(send_times[member_id])
    ]
    assert result(analysing.contact_pressure, messages=sends * 2) == to_multiset(
        [("apart", 2, 1, START), ("within", 4, 2, START + WEEK - TICK)]
    )


def test_signup_funnel_enforces_step_order_and_inclusive_30_day_window(result):
    delays = {"edge": 30 * DAY, "late": 30 * DAY + TICK, "at once": 0 * DAY}
    attendance = {"showed_up": "true", "arrived_at": START}
    signups = [make_signup(member_id, START, **attendance) for member_id in delays]
    signups += [
        make_signup("early", START - TICK, **attendance),
        make_signup("backwards", START + TICK, **attendance),
    ]
    member_ids = [row["member_id"] for row in signups]
    members = [
        {"member_id": member_id, "created_at": START, "acquisition_source": member_id}
        for member_id in member_ids
    ]
    clicks = [click(member_id, START + delay) for member_id, delay in delays.items()]
    tables = {"members": members, "registrations": signups, "messages": clicks}
    assert result(analysing.signup_funnel, **tables) == to_multiset(
        [
            ("edge", 1, 1, 1, 1),
            ("late", 1, 1, 1, 0),
            ("at once", 1, 1, 1, 0),
            ("backwards", 1, 1, 0, 0),
            ("early", 1, 0, 0, 0),
        ]
    )


def test_retention_counts_calendar_months(result):
    february = datetime(2026, 2, 1)
    members = [{"member_id": member_id, "created_at": START} for member_id in "abcd"]
    members.append({"member_id": "e"})
    clicks = [
        click("a", sent_at) for sent_at in (february - TICK, february, february + DAY)
    ]
    clicks += [
        click("b", february),
        click("c", datetime(2025, 12, 31)),
        click("e", february),
    ]
    clicks.append(click("c", datetime(2027, 1, 1)))
    assert result(
        analysing.cohort_retention, members=members, messages=clicks
    ) == to_multiset(
        (date(2026, 1, 1), *row)
        for row in [(0, 4, 1, 0.25), (1, 4, 2, 0.5), (12, 4, 1, 0.25)]
    )


def test_audience_overlap_breaks_top_five_ties_by_event_code(result):
    audiences = {
        "hub": "abcdef",
        "z": "ab",
        "apart": "x",
        **dict(zip("pqrst", "bcdef")),
    }
    signups = [
        make_signup(member_id, START, event_code=fair)
        for fair in audiences
        for member_id in audiences[fair]
    ]
    overlaps = result(analysing.fair_audience_overlap, registrations=signups * 2)
    assert to_multiset(
        row for row in overlaps if row[0] in ("hub", "apart")
    ) == to_multiset(
        [
            ("hub", 1, "z", 2, 2 / 6),
            *(("hub", *ranked_fair, 1, 1 / 6) for ranked_fair in enumerate("pqrs", 2)),
        ]
    )


def test_declared_changes_compares_only_first_and_latest_values(result):
    signups = [
        make_signup(
            "1", START, city="Metz", level="", group_level="BTS", field_interests="Art"
        ),
        make_signup("1", START, city="Lyon"),
        make_signup("1", START + DAY, level="Master", field_interests="Law"),
        make_signup("1.0", START + WEEK, city="Nice", field_interests="Art"),
        make_signup("1", START + WEEK, city=""),
        make_signup("1", None, level="Doctorat"),
    ]
    assert result(analysing.declared_changes, registrations=signups) == to_multiset(
        [
            ("1", "city", "Lyon", "", START, START + WEEK),
            ("1", "registration_level", "BTS", "Master", START, START + DAY),
        ]
    )


def test_trial_effect_uses_intention_to_treat_and_deduplicates_members_per_fair(result):
    after_cutoff = datetime(2026, 5, 4, 12) + TICK
    treatment = [
        (START, START),
        (START, START),
        (None, None),
        (after_cutoff, after_cutoff),
    ]
    holdout = [(None, None)] * 4
    tickets = [
        {
            "member_id": str(i),
            "event_code": "F",
            "holdout": i > 3,
            "sent_at": sent_at,
            "reused_at": reused_at,
        }
        for i, (sent_at, reused_at) in enumerate(treatment + holdout)
    ]
    tickets.append({**tickets[0], "member_id": "0.0", "reused_at": None})
    expected_metrics = (None, 4, 4, 0.5, 0.0, 0.5, 0.49, 1.0)
    assert result(
        analysing.followup_trial_effect, followup_trial=tickets
    ) == to_multiset([(True, *expected_metrics), (False, *expected_metrics)])
