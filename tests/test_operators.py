"""Tests that the generic operators match naive implementations and mitigate key skew."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from fairlead.operators import components, ranking, skew
from fairlead.operators.frames import literal_frame, select_available, union_all
from fairlead.operators.ranking import with_row_number, top_k
from fairlead.operators.skew import (
    find_hot_member_keys,
    with_preceding_aggregates,
    salted_join,
)
from tests.support import to_multiset, make_hot_keys_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("no_shortcuts")


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = to_multiset(
        df.select("*", spark_partition_id().alias("p")).checkpoint().select("p")
    )
    return max(sizes.values()) / sizes.total()


def test_with_row_number_matches_window_function(spark):
    df = spark.range(2_000).selectExpr(
        "id % 3 AS week", "id % 7 AS score", "string(id) AS key"
    )
    order = [desc("score"), "key"]
    window = Window.partitionBy("week")
    expected_df = df.select(
        "*", row_number().over(window.orderBy(*order)), count("*").over(window)
    )
    assert to_multiset(with_row_number(df, order, by=["week"])) == to_multiset(
        expected_df
    )


def test_with_row_number_orders_tied_scores_across_partitions(spark):
    numbered_df = with_row_number(
        spark.range(4_000).selectExpr("1 AS score", "id"), ["score", "id"]
    )
    assert [row.position for row in numbered_df.collect()] == list(range(1, 4_001))
    assert get_max_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("k", [1, 1_234, 5_000])
def test_kth_smallest_returns_exact_value(spark, monkeypatch, k):
    monkeypatch.setattr(ranking, "SELECTION_SAMPLE", 200)
    keys_df = spark.range(5_000).selectExpr("string(id) AS key")
    assert (
        ranking.kth_smallest(keys_df, k, 5_000) == sorted(map(str, range(5_000)))[k - 1]
    )


def test_top_k_limits_groups_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS half", "id"), 2, [desc("id")], ["half"]
    )
    assert to_multiset(top_df) == to_multiset(
        [(0, 1, 98), (0, 2, 96), (1, 1, 99), (1, 2, 97)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_hot_key_detection_normalizes_member_ids(spark):
    raw_id_expr = "coalesce(get(array('7', ' 7.0', 'nan'), int(id % 6)), string(id))"
    hot_keys_df = find_hot_member_keys(
        spark.range(900_000).selectExpr(f"{raw_id_expr} AS member_id")
    )
    assert to_multiset(hot_keys_df) == to_multiset([("7",)])


def test_hot_key_detection_has_no_key_count_limit(spark, monkeypatch):
    df = spark.range(4_500).selectExpr("id % 3000 AS key")
    assert skew.busy_keys(df, "key") is None
    monkeypatch.setattr(skew, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_BUSY_ROWS", 2)
    assert to_multiset(skew.busy_keys(df, "key")) == to_multiset(zip(range(1_500)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("busy", [[], [0, 1, 99]])
def test_salted_join_matches_unsalted_join(spark, how, busy):
    fact_df = spark.range(300).selectExpr("nullif(id % 5, 4) AS key", "id % 2 AS value")
    lookup_df = spark.range(1, 7).selectExpr("id AS key", "-id AS label")
    salted_df = salted_join(
        fact_df, lookup_df, ["key"], make_hot_keys_df(spark, busy), how
    )
    assert to_multiset(salted_df) == to_multiset(fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("key", ["1L", "nullif(id, id)"])
def test_salted_join_distributes_duplicate_rows_and_null_keys(spark, key):
    duplicates_df = (
        spark.range(0, 6_400, numPartitions=64).selectExpr(f"{key} AS key").checkpoint()
    )
    lookup_df = spark.range(3).selectExpr("id AS key", "-id AS label")
    assert (
        get_max_partition_fraction(
            salted_join(
                duplicates_df, lookup_df, ["key"], make_hot_keys_df(spark, [1]), "left"
            )
        )
        < 0.3
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_lookup_join_respects_broadcast_row_limit(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    matched_df = skew.lookup_join(
        spark.range(10), spark.range(8, 11), ["id"], "left_semi"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(matched_df)) == broadcast
    assert to_multiset(matched_df) == to_multiset([(8,), (9,)])


def test_lookup_join_respects_broadcast_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    notes_df = spark.range(3).selectExpr("id", "repeat('x', 400) AS note")
    assert "BroadcastHashJoin" not in get_physical_plan(
        skew.lookup_join(spark.range(9), notes_df, ["id"])
    )


@pytest.mark.parametrize(("size", "broadcast"), [(100, True), (10**8, False)])
def test_only_small_lookup_tables_are_broadcast(spark, size, broadcast):
    joined_df = spark.range(5).join(
        skew.broadcast_if_small(spark.range(size)), "id", "left"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


@pytest.mark.parametrize("busy", [[], ["absent"], ["busy"], ["busy", "calm"]])
@pytest.mark.parametrize(
    "pace", [timedelta(minutes=30), timedelta(microseconds=1)], ids=str
)
def test_preceding_aggregates_match_naive_loop(spark, busy, pace):
    rng = random.Random(0)
    events = sorted(
        (key, datetime(2026, 1, 1) + pace * rng.randrange(200), tiebreaker, value)
        for tiebreaker, key in enumerate(["busy"] * 900 + ["calm"] * 20)
        for value in [rng.choice([None, *range(-5, tiebreaker)])]
    )
    expected = []
    for index, event in enumerate(events):
        preceding_values = [
            e[3] for e in events[:index] if e[0] == event[0] and e[3] is not None
        ]
        expected.append(
            (*event, sum(preceding_values), max(preceding_values, default=None))
        )

    events_df = literal_frame(
        spark, events, "key string, time timestamp_ntz, tie int, value int"
    )
    value = col("value")
    hot_keys_df = make_hot_keys_df(spark, busy)
    result_df = with_preceding_aggregates(
        events_df, "key", ["time", "tie"], hot_keys_df, {"total": value}, {"top": value}
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert (get_max_partition_fraction(result_df) < 0.3) == ("busy" in busy)


@pytest.mark.parametrize("salted", [False, True])
def test_connected_components_on_chain_cycle_and_star_graphs(
    spark, monkeypatch, salted
):
    chain = random.Random(0).sample(range(100, 164), 64)
    edges_by_root = {
        100: list(zip(chain, chain[1:])),
        1: [(1, 2), (2, 3), (3, 1), (1, 2), (3, 3)],
    }
    edges_by_root[10] = [(40, leaf) for leaf in range(10, 40)]
    if salted:
        monkeypatch.setattr(components, "MIN_BUSY_ROWS", 0)
        monkeypatch.setattr(
            components, "busy_keys", lambda *_: make_hot_keys_df(spark, [10, 40, 100])
        )
    edges_df = literal_frame(
        spark, [*sum(edges_by_root.values(), []), (5, 5)], "a int, b int"
    )
    expected = {
        (node, root)
        for root, edges in edges_by_root.items()
        for edge in edges
        for node in edge
    }
    assert to_multiset(components.connected_components(edges_df)) == to_multiset(
        expected - set(zip(edges_by_root, edges_by_root))
    )


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    df = literal_frame(spark, [(1, "a")], "id int, text string")
    union_df = union_all([df, df.select("text", "id"), df.select("id")])
    selected_df = select_available(union_df, ["text", "absent", "id"])
    assert to_multiset(selected_df) == to_multiset([("a", 1), ("a", 1), (None, 1)])
