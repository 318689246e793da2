"""Reports on all scored profiles, regardless of contact eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    percentile,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from fairlead.config import ScoreRules
from fairlead.functions.numbers import to_hundredths
from fairlead.scoring.classes import class_sizes


def profile_coverage(profiles: DataFrame) -> DataFrame:
    """Summarize profile completeness and engagement signal counts in a single row."""
    return profiles.selectExpr(
        "count(*) AS profiles",
        "count(region) AS with_region",
        "try_divide(count(region), count(*)) AS region_share",
        "count(domain) AS with_domain",
        "try_divide(count(domain), count(*)) AS domain_share",
        "count_if(no_show) AS no_shows",
        "try_divide(count_if(no_show), count(*)) AS no_show_share",
        "count_if(email_opened) AS opened",
        "count_if(email_clicked) AS clicked",
        "count_if(chatbot_sessions > 0) AS chatted",
    )


def score_summary(scored: DataFrame) -> DataFrame:
    """Compute exact summary statistics of the composite score as a single row.

    Scores have at most 10,001 distinct values, so all statistics come from a small histogram.
    Sums use integer hundredths, so they do not depend on summation order.
    """
    histogram = scored.groupBy(to_hundredths("composite_score").alias("score")).count()
    score = col("score")
    frequency = col("count").cast("decimal(19,0)")
    n = F.sum(frequency)
    total = F.sum(frequency * score)
    sum_sq = F.sum(frequency * score * score)
    variance_numerator = (n * sum_sq - total * total).cast("double")
    statistics = {
        "mean_score": total.cast("double") / n,
        "std_score": sqrt(try_divide(variance_numerator, n * (n - 1))),
        "min_score": F.min(score),
        **{f"p{q}": percentile(score, q / 100, col("count")) for q in (25, 50, 75)},
        "max_score": F.max(score),
    }
    return histogram.agg(
        zeroifnull(F.sum("count")).alias("profiles"),
        *((rint(value) / 100).alias(name) for name, value in statistics.items()),
    )


def compliance_funnel(scored: DataFrame) -> DataFrame:
    """Count excluded profiles by the first contact rule they fail, as a single row."""
    return scored.selectExpr(
        "count(*) AS profiles",
        "count_if(eligible) AS kept",
        "count_if(NOT eligible) AS excluded",
        "count_if(consent IS NULL) AS no_account",
        "count_if(NOT consent) AS no_consent",
        "count_if(consent AND NOT adult) AS minor",
        "count_if(consent AND adult AND NOT active) AS inactive",
        "count_if(eligible AND estimated_age IS NULL) AS kept_unknown_age",
    )


def class_distribution(scored: DataFrame, rules: ScoreRules) -> DataFrame:
    """Compute each class's size and share among all profiles and among leads, zero-filled."""
    population_sizes = scored.selectExpr(
        "count(*) AS scored", "count_if(eligible) AS leads"
    )
    class_counts = class_sizes("size", rules)
    return (
        population_sizes.unpivot([], ["scored", "leads"], "population", "size")
        .withColumns(class_counts)
        .unpivot(["population", "size"], list(class_counts), "lead_class", "members")
        .selectExpr(
            "population", "lead_class", "members", "try_divide(members, size) AS share"
        )
    )


def global_kpis(scored: DataFrame, rules: ScoreRules) -> DataFrame:
    """Compute a single row of KPIs from a histogram of lead scores."""
    lead_score = when(col("eligible"), to_hundredths("composite_score"))
    histogram = scored.groupBy(lead_score.alias("score")).agg(
        expr("count(*) AS profiles"), expr("count_if(no_show) AS no_shows")
    )
    totals = histogram.selectExpr(
        "zeroifnull(sum(profiles) FILTER (WHERE score IS NOT NULL)) AS total_leads",
        "rint(percentile(score, 0.5, profiles) / 10) / 10 AS median_score",
        "zeroifnull(sum(profiles)) AS total_scored",
        "zeroifnull(sum(no_shows) FILTER (WHERE score IS NOT NULL)) AS no_show_leads",
    )
    class_counts = class_sizes("total_leads", rules)
    return totals.select(
        "total_leads",
        *(size.alias(f"class_{name.lower()}") for name, size in class_counts.items()),
        "median_score",
        "total_scored",
        "no_show_leads",
    )
