"""Test analytics on large-table code paths and against brute force. All emails are synthetic."""

import itertools
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from fairlead import session
from fairlead.analytics import attribution, identity
from fairlead.analytics.identity import (
    find_near_duplicate_emails,
    shared_contact_groups,
)
from fairlead.analytics.mailings import contact_pressure
from fairlead.analytics.raking import RAKING_COLUMNS, compute_raking_weights
from fairlead.operators.frames import literal_frame
from fairlead.plans import analysing, jobs
from tests.support import (
    to_multiset,
    make_source_df,
    get_physical_plan,
    run_reference_sql,
)


@pytest.mark.usefixtures("as_if_large", "no_shortcuts")
@pytest.mark.parametrize(
    "job",
    [
        "member_actions",
        "signup_funnel",
        "registration_attribution",
        "contact_pressure",
        "unsubscribe_suppression",
        "interest_demand",
        "shared_contact_groups",
        "fair_no_show_report",
        "purge_closed_accounts",
        "consent_history",
        "delivery_audit",
        "lead_allocation",
        "stream_unconverted_clicks",
    ],
)
def test_splitting_skewed_keys_preserves_results(spark, odd_folder, job):
    assert to_multiset(jobs()[job](spark, odd_folder)) == to_multiset(
        run_reference_sql(job, odd_folder)
    )


def generate_repeated_sends():
    """Generate sends with duplicates, on the hour or a microsecond after, around the DST start."""
    rng = random.Random(0)
    start = datetime(2026, 3, 22)
    sends = [
        {
            "member_id": str(rng.randrange(5)),
            "message_id": str(rng.randrange(3)),
            "sent_at": start
            + timedelta(hours=rng.randrange(300), microseconds=rng.randrange(2)),
        }
        for _ in range(1_500)
    ]
    return sends + sends[:500]


def test_contact_pressure_scales_partitions_and_uses_one_shuffle_and_sort(
    spark, monkeypatch
):
    messages_df = make_source_df(spark, "messages", generate_repeated_sends())
    plan = get_physical_plan(contact_pressure(messages_df))
    assert re.findall(r"HashAggregate|Sort |Exchange", plan) == ["Sort ", "Exchange"]
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert contact_pressure(messages_df).rdd.getNumPartitions() == 20
    assert contact_pressure(messages_df.union(messages_df)).rdd.getNumPartitions() == 40


@pytest.mark.parametrize(
    "window", [timedelta(days=7), timedelta(hours=3), timedelta.resolution]
)
def test_contact_pressure_matches_brute_force_rolling_count(spark, window):
    sends = generate_repeated_sends()
    times_by_member = defaultdict(list)
    for member_id, _, sent_at in to_multiset(sends):
        times_by_member[member_id].append(sent_at)
    expected = []
    for member_id, times in times_by_member.items():
        counts = {
            end: sum(end - window < ts <= end for ts in times) for end in sorted(times)
        }
        expected.append(
            (member_id, len(times), max(counts.values()), max(counts, key=counts.get))
        )
    assert to_multiset(
        contact_pressure(make_source_df(spark, "messages", sends), window)
    ) == to_multiset(expected)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_finds_all_email_pairs_at_edit_distance_one(spark):
    rng = random.Random(0)
    emails = [
        "".join(rng.choices("aaB@@é\N{SNAKE} ", k=rng.randrange(6))) for _ in range(600)
    ]
    emails += [None, "x" * 900 + "@a", "x" * 900 + "@b", "x" * 899 + "@b"]
    accounts = [(str(i), email) for i, email in enumerate(emails)]
    member_by_email = {}
    for member_id, email in sorted(accounts):
        if email and "@" in email:
            member_by_email.setdefault(email.strip().lower(), member_id)
    expected = [
        (member_by_email[a], member_by_email[b], len(a) == len(b))
        for a, b in itertools.combinations(member_by_email, 2)
        if is_one_edit_apart(a, b)
    ]
    pairs_df = find_near_duplicate_emails(
        literal_frame(spark, accounts, "member_id string, email string")
    )
    assert to_multiset(pairs_df) == to_multiset(expected)


def test_long_repeated_character_run_does_not_self_match(spark):
    prefix = "x" * 20_000
    accounts = [("a", f"{prefix}@t"), ("b", f"{prefix}x@t"), ("c", f"{prefix}@u")]
    pairs_df = find_near_duplicate_emails(
        literal_frame(spark, accounts, "member_id string, email string")
    )
    assert re.search(r"Join \[variant#\d+L, gap#\d+\]", get_physical_plan(pairs_df))
    assert to_multiset(pairs_df) == to_multiset([("a", "b", False), ("a", "c", True)])


def test_email_matching_avoids_broadcast_even_on_small_tables(spark):
    accounts = [
        ("a", "ann@x.test"),
        ("b", "anne@x.test"),
        ("c", "anna@x.test"),
        ("d", "z@y.test"),
    ]
    pairs_df = find_near_duplicate_emails(
        literal_frame(spark, accounts, "member_id string, email string")
    )
    assert to_multiset(pairs_df) == to_multiset(
        [("a", "b", False), ("a", "c", False), ("b", "c", True)]
    )
    assert "Broadcast" not in get_physical_plan(pairs_df)


def test_deletion_hashing_scales_partitions_and_keeps_only_shared_hashes(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    emails = ["a@t", "b@t", "x" * 189 + "@t"]
    addresses_df = literal_frame(spark, enumerate(emails), "address long, email string")
    shared_df = identity._find_shared_deletion_hashes(addresses_df)
    assert shared_df.rdd.getNumPartitions() == 20
    assert to_multiset(shared_df.select("address", "gap")) == to_multiset(
        [(0, 1), (1, 1)]
    )


def test_shared_contact_links_at_most_twenty_accounts_within_same_channel(spark):
    accounts = [(f"a{n:02d}", " Shared@x.test", None) for n in range(20)]
    accounts += [(f"b{n:02d}", "placeholder@x.test", "") for n in range(21)]
    accounts += [("c", "123", None), ("d", None, "1-2-3")]
    accounts_df = literal_frame(
        spark, accounts, "member_id string, email string, phone string"
    )
    expected = [
        (m, "a00", 20) if m.startswith("a") else (m, m, 1) for m, _, _ in accounts
    ]
    assert to_multiset(shared_contact_groups(accounts_df)) == to_multiset(expected)


def reference_raking_weights(profiles, sweeps):
    leads = [profile for profile in profiles if profile["eligible"]]
    categories = {column: {lead[column] for lead in leads} for column in RAKING_COLUMNS}
    population = [
        p
        for p in profiles
        if all(p[column] in categories[column] for column in RAKING_COLUMNS)
    ]
    weights = {lead["member_id"]: 1.0 for lead in leads}
    for column in RAKING_COLUMNS * sweeps:
        target_totals = Counter(profile[column] for profile in population)
        weighted_totals = Counter()
        for lead in leads:
            weighted_totals[lead[column]] += weights[lead["member_id"]]
        for lead in leads:
            weights[lead["member_id"]] *= (
                target_totals[lead[column]] / weighted_totals[lead[column]]
            )
    return weights


def test_raking_matches_python_reference(spark, odd_folder):
    weights = dict(analysing.lead_raking_weights(spark, odd_folder).collect())
    assert weights == pytest.approx(
        reference_raking_weights(run_reference_sql("profiles", odd_folder), sweeps=20)
    )


@pytest.mark.usefixtures("as_if_large")
def test_raking_without_broadcasts_matches_python_reference(spark, odd_folder):
    profiles = run_reference_sql("profiles", odd_folder)
    string_columns = ("member_id", *RAKING_COLUMNS)
    rows = [
        (bool(p["eligible"]), *(p[name] for name in string_columns)) for p in profiles
    ]
    schema = ", ".join(
        ["eligible boolean", *(f"{name} string" for name in string_columns)]
    )
    weights_df = compute_raking_weights(literal_frame(spark, rows, schema), sweeps=2)
    assert dict(weights_df.collect()) == pytest.approx(
        reference_raking_weights(profiles, sweeps=2)
    )


@pytest.mark.usefixtures("as_if_large")
def test_removal_effects_match_reference_markov_chain(spark, odd_folder):
    signups = defaultdict(list)
    touchpoints = defaultdict(set)
    for row in run_reference_sql("registration_rows", odd_folder):
        if row["registered_at"]:
            signups[row["key"]].append(row["registered_at"])
    for row in run_reference_sql("message_rows", odd_folder):
        if row["clicked"] and None not in (row["key"], row["sent_at"], row["topic"]):
            if all(row["sent_at"] < signup for signup in signups[row["key"]]):
                touchpoints[row["key"]].add((row["sent_at"], row["topic"]))
    transitions = defaultdict(list)
    for member_id, clicks in touchpoints.items():
        path = [
            "Start",
            *(topic for _, topic in sorted(clicks)),
            "Won" if signups[member_id] else "Lost",
        ]
        for origin, target in itertools.pairwise(path):
            transitions[origin].append(target)

    def conversion_prob(removed_topic=None):
        probs = Counter(Won=1.0)
        for _, state in itertools.product(
            range(300), transitions.keys() - {removed_topic}
        ):
            probs[state] = sum(probs[target] for target in transitions[state]) / len(
                transitions[state]
            )
        return probs["Start"]

    topics = transitions.keys() - {"Start"}
    expected = [
        (
            topic,
            conversion_prob(),
            conversion_prob(topic),
            1 - conversion_prob(topic) / conversion_prob(),
        )
        for topic in topics
    ]
    assert len(expected) == 4
    assert to_multiset(
        analysing.topic_removal_effects(spark, odd_folder)
    ) == to_multiset(expected)


def test_removal_effects_scale_to_thousands_of_topics(spark):
    # Each member clicks a unique topic, and members with even IDs then register.
    members_df = spark.range(2_500).selectExpr("string(id) AS member_id", "id")
    timestamp_sql = "TIMESTAMP_NTZ '2026-01-0{}'".format
    clicks_df = members_df.selectExpr(
        "*", "member_id topic", "'true' clicked", f"{timestamp_sql(1)} sent_at"
    )
    signups_df = members_df.filter("id % 2 = 0").selectExpr(
        "*", f"{timestamp_sql(2)} AS registered_at"
    )
    assert to_multiset(
        attribution.compute_topic_removal_effects(signups_df, clicks_df)
    ) == to_multiset(
        (str(n), 0.5, 0.5, 0.0) if n % 2 else (str(n), 0.5, 0.4996, 0.0008)
        for n in range(2_500)
    )
