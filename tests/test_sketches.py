"""Tests comparing sketch estimates with exact results on tables large enough to force approximation."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from fairlead.plans import estimating
from tests.odd_tables import generate_edge_case_tables
from tests.support import run_reference_sql, write_tables


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    """Write the edge-case tables with many extra synthetic members, two near the hot-key threshold."""
    rng = random.Random(0)
    tables = generate_edge_case_tables()
    member_ids = [
        *map(str, rng.choices(range(90_000), k=79_000)),
        *["over"] * 410,
        *["under"] * 310,
    ]
    for member_id in rng.sample(member_ids, len(member_ids)):
        event_time = datetime(2026, rng.randint(1, 2), 9)
        message = {
            "journey_id": rng.randrange(3),
            "topic": rng.choice("xxy"),
            "opened": "true",
        }
        tables["messages"].append(
            {
                "member_id": member_id,
                "season": "25/26",
                "sent_at": event_time,
                **message,
            }
        )
        end_time = event_time + timedelta(seconds=rng.expovariate(0.01))
        tables["chats"].append({"created_at": event_time, "last_message_at": end_time})
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="module")
def messages(crowded_folder):
    return [
        row
        for row in run_reference_sql("message_rows", crowded_folder)
        if row["key"] is not None
    ]


def assert_is_quantile(estimate, values, probability):
    rank_tolerance = 0.005 * len(values) + 1
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= probability * len(values) + rank_tolerance
    )
    assert (
        sum(value <= estimate for value in values)
        >= probability * len(values) - rank_tolerance
    )


def test_approx_journey_reach(spark, crowded_folder, messages):
    recipients = defaultdict(list)
    for row in messages:
        if row["journey_id"] is not None and row["sent_at"]:
            month = row["sent_at"].date().replace(day=1)
            for group_key in itertools.product(
                [row["journey_id"], None], [month, None]
            ):
                recipients[group_key].append(row["key"])
    estimates = estimating.approx_journey_reach(spark, crowded_folder).collect()
    assert len(estimates) == len(recipients)
    for journey_id, month, row_count, reach in estimates:
        assert row_count == len(recipients[journey_id, month])
        assert reach == pytest.approx(len(set(recipients[journey_id, month])), rel=0.03)


def test_approx_topic_overlap(spark, crowded_folder, messages):
    audiences = defaultdict(set)
    for row in messages:
        if row["opened"] and row["season"] == "25/26" and row["topic"] is not None:
            audiences[row["topic"]].add(row["key"])
    estimates = sorted(estimating.approx_topic_overlap(spark, crowded_folder).collect())
    assert [row[:2] for row in estimates] == list(
        itertools.combinations(sorted(audiences), 2)
    )
    for a, b, approx_union, approx_intersection in estimates:
        union = len(audiences[a] | audiences[b])
        intersection = len(audiences[a] & audiences[b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=0.03 * union
        )


def test_approx_hot_keys(spark, crowded_folder, messages):
    emails = (
        row["email"] or "" for row in run_reference_sql("member_rows", crowded_folder)
    )
    exact_counts = {
        "messages.member_id": Counter(row["key"] for row in messages),
        "members.email": Counter(
            filter(None, (email.strip().lower() for email in emails))
        ),
    }
    estimates = estimating.approx_hot_keys(spark, crowded_folder).collect()
    for source, counts in exact_counts.items():
        total = counts.total()
        hot_keys = {row.value: row for row in estimates if row.source == source}
        assert {value for value, n in counts.items() if n >= 0.005 * total} <= set(
            hot_keys
        )
        for value, row in hot_keys.items():
            assert counts[value] >= 0.004 * total and row.source_rows == total
            assert row.estimated_rows == pytest.approx(counts[value], abs=0.001 * total)
    assert {"over", "under"} & {row.value for row in estimates} == {"over"}


def test_approx_chat_quantiles(spark, crowded_folder):
    observations = defaultdict(list)
    for chat in filter(
        lambda row: row["created_at"], run_reference_sql("chat_rows", crowded_folder)
    ):
        start = chat["created_at"]
        end = chat["last_message_at"]
        month = start.date().replace(day=1)
        tokens = (chat["input_tokens"], chat["output_tokens"])
        if end and end >= start:
            observations[month, "seconds"].append((end - start).total_seconds())
        if None not in tokens and sum(tokens) >= 0:
            observations[month, "tokens"].append(sum(tokens))
    estimates = estimating.approx_chat_quantiles(spark, crowded_folder).collect()
    assert len(estimates) == len(observations)
    for month, metric, count, *quantiles in estimates:
        assert count == len(observations[month, metric])
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_is_quantile(estimate, observations[month, metric], probability)


def test_approx_lead_classes(spark, odd_folder):
    reference_leads = run_reference_sql("activate_leads", odd_folder)
    scores = {row["member_id"]: row["composite_score"] for row in reference_leads}
    leads = estimating.approx_lead_classes(spark, odd_folder).collect()
    assert {lead.member_id: lead.composite_score for lead in leads} == scores
    ((threshold_b, threshold_a),) = {(lead.cut_b, lead.cut_a) for lead in leads}
    assert_is_quantile(threshold_b, list(scores.values()), 0.55)
    assert_is_quantile(threshold_a, list(scores.values()), 0.85)
    for _, score, _, _, lead_class in leads:
        assert lead_class == "CBA"[(score > threshold_b) + (score > threshold_a)]
