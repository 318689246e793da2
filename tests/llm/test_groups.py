"""Test that salted totals and joins match unsalted ones and spread a hot key across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from fairlead.llm.groups import salted_left_join, with_group_totals
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("no_shortcuts")


@pytest.fixture
def rows(spark):
    return spark.range(3_000).selectExpr(
        "id", "IF(id < 2000, -1, nullif(id % 700, 3)) AS key"
    )


def count_large_group_partitions(df):
    key_partitions = df.select("key", spark_partition_id()).collect()
    return len({partition_id for key, partition_id in key_partitions if key == -1})


def test_group_totals_match_window_aggregation(rows):
    window = Window.partitionBy("key")
    window_exprs = F.min("id").over(window), count("*").over(window).alias("n")
    expected = rows.dropna().select("key", "id", *window_exprs)
    aggregations = {"first": (F.min, "id"), "n": (F.sum, lit(1))}
    actual = with_group_totals(rows, "key", "id", aggregations, having="n > 1")
    assert to_multiset(actual) == to_multiset(expected.filter("n > 1"))
    assert count_large_group_partitions(actual) > 3


def test_salted_join_matches_unsalted_join(spark, rows):
    labels = spark.range(-1, 50).selectExpr("id AS key", "string(id) AS label")
    actual = salted_left_join(rows, labels, "key", "id")
    assert to_multiset(actual) == to_multiset(rows.join(labels, "key", "left"))
    assert count_large_group_partitions(actual) > 3
