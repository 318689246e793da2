"""Lead classes A, B and C, assigned by percentile rank so they adapt to any score distribution."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from fairlead.config import ScoreRules
from fairlead.functions.reuse import reusable
from fairlead.operators.ranking import kth_smallest, with_row_number
from fairlead.session import run_concurrently

CLASSES = ("A", "B", "C")


def lead_sort_order() -> list[Column]:
    """Return the sort order for all lead lists: score, then string member key, both descending."""
    return [desc("composite_score"), desc("member_id")]


def with_classes(
    scored_df: DataFrame, rules: ScoreRules, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ranks and assign lead classes. The result is sorted by descending score.

    Adds ``lead_order`` (1 is the best), ``score_rank`` (1 is the worst) and ``lead_class``. Tied
    scores can span a class boundary. If only the class is needed, ``lead_class`` is cheaper.

    Args:
        by: Low-cardinality columns to partition the ranking by, such as week or scenario.
    """
    numbered_df = with_row_number(scored_df, lead_sort_order(), by)
    return numbered_df.withColumns(_ranking_columns(rules)).drop(
        "position", "population"
    )


def lead_class(scored_df: DataFrame, rules: ScoreRules) -> Column:
    """Build an expression that assigns the same classes as ``with_classes`` without sorting.

    Scores have at most 10,001 distinct values, so a histogram gives each class's boundary score.
    Ties at that score are resolved by selecting the key of the last member in the class. The
    input is scanned several times, so it should be checkpointed.
    """
    histogram = sorted(scored_df.groupBy("composite_score").count().collect())
    if not histogram:
        return lit(None).cast("string")
    cumulative_counts = list(accumulate(count for _, count in histogram))
    score = col("composite_score")

    def is_within_percentile(percentile: int) -> Column:
        boundary_rank = percentile * (cumulative_counts[-1] - 1) // 100 + 1
        index = bisect_left(cumulative_counts, boundary_rank)
        boundary_score, tie_count = histogram[index]
        tied_keys_df = scored_df.filter(score == boundary_score).select("member_id")
        boundary_key = kth_smallest(
            tied_keys_df,
            boundary_rank - cumulative_counts[index] + tie_count,
            tie_count,
        )
        return (score < boundary_score) | (
            (score == boundary_score) & (col("member_id") <= boundary_key)
        )

    in_c, in_c_or_b = run_concurrently(
        scored_df.sparkSession, is_within_percentile, rules.class_cuts
    )
    return when(in_c, "C").when(in_c_or_b, "B").otherwise("A")


def class_sizes(population_col: str, rules: ScoreRules) -> dict[str, Column]:
    """Compute the size of each class from the total row count, without sorting."""
    max_rank_c, max_rank_b = _class_boundary_ranks(population_col, rules)
    return {
        "A": col(population_col) - max_rank_b,
        "B": max_rank_b - max_rank_c,
        "C": max_rank_c,
    }


def approximate_class_thresholds(
    scored_df: DataFrame, rules: ScoreRules
) -> tuple[float | None, float | None]:
    """Estimate the upper score thresholds of classes C and B, with a relative rank error of 0.001."""
    probabilities = [percentile / 100 for percentile in rules.class_cuts]
    cut_b, cut_a = scored_df.approxQuantile(
        "composite_score", probabilities, 0.001
    ) or (None, None)
    return cut_b, cut_a


def with_classes_by_thresholds(
    scored_df: DataFrame, cut_b: float | None, cut_a: float | None
) -> DataFrame:
    """Classify rows by fixed thresholds. Tied scores share a class, and new leads need no ranking."""
    score = col("composite_score")
    return scored_df.withColumns(
        {"cut_b": lit(cut_b).cast("double"), "cut_a": lit(cut_a).cast("double")}
    ).withColumn(
        "lead_class",
        when(score <= col("cut_b"), "C")
        .when(score <= col("cut_a"), "B")
        .otherwise("A"),
    )


@reusable
def _ranking_columns(rules: ScoreRules) -> dict[str, Column]:
    max_rank_c, max_rank_b = _class_boundary_ranks("population", rules)
    rank = expr("population - position + 1")
    return {
        "lead_order": col("position"),
        "score_rank": rank,
        "lead_class": when(rank <= max_rank_c, "C")
        .when(rank <= max_rank_b, "B")
        .otherwise("A"),
    }


def _class_boundary_ranks(population_col: str, rules: ScoreRules) -> list[Column]:
    """Return each cutoff's highest rank r with 100 * (r - 1) <= percentile * (population - 1)."""
    return [
        expr(
            f"least({population_col}, {percentile} * ({population_col} - 1) DIV 100 + 1)"
        )
        for percentile in rules.class_cuts
    ]
