"""Fair audience analytics: study field demand and audience overlap."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
)

from fairlead.functions.text import is_answered, split_entries, entry_label, parse_flag
from fairlead.operators.ranking import top_k
from fairlead.operators.skew import find_hot_member_keys, lookup_join, salted_join
from fairlead.sources.filters import filter_valid_member_keys


def build_fair_visits(registrations: DataFrame) -> DataFrame:
    """Return one row per fair and registrant, marked attended if any source row shows it."""
    return (
        _filter_fair_registrations(registrations)
        .groupBy("event_code", "member_id")
        .agg(bool_or(parse_flag("showed_up")).alias("attended"))
    )


def filter_held_fairs(visits: DataFrame, attended: str = "attended") -> DataFrame:
    """Filter out fairs with no attendance, which are treated as upcoming.

    Args:
        visits: DataFrame with an ``event_code``. It is scanned twice, so prefer a checkpoint.
        attended: SQL predicate that is true for rows that indicate attendance.
    """
    held_fairs = visits.filter(attended).select("event_code").distinct()
    return lookup_join(visits, held_fairs, ["event_code"], "left_semi")


def interest_demand(registrations: DataFrame, k: int = 5) -> DataFrame:
    """Return each fair's top ``k`` study fields by registrant count, with attendee counts."""
    interests = (
        _filter_fair_registrations(registrations)
        .withColumn("entry", explode(split_entries("field_interests")))
        .select("event_code", "member_id", entry_label("entry").alias("interest"))
        .filter(is_answered("interest"))
        .distinct()
    )
    visits = build_fair_visits(registrations)
    demand = (
        salted_join(
            interests,
            visits,
            ["member_id", "event_code"],
            find_hot_member_keys(registrations),
        )
        .groupBy("event_code", "interest")
        .agg(count("*").alias("members"), count_if("attended").alias("attendees"))
    )
    return (
        top_k(demand, k, [desc("members"), "interest"], by=["event_code"])
        .join(_compute_audience_sizes(visits), "event_code")
        .withColumn("share", expr("members / audience"))
        .drop("audience")
    )


def compute_audience_overlap(registrations: DataFrame, k: int = 5) -> DataFrame:
    """For each fair, return the top ``k`` other fairs by Jaccard similarity of registrants."""
    visits = (
        _filter_fair_registrations(registrations)
        .select("event_code", "member_id")
        .distinct()
    )
    sizes = _compute_audience_sizes(visits)
    overlaps = (
        _count_shared_members(visits)
        .join(sizes, "event_code")
        .join(sizes.toDF("other_code", "other_audience"), "other_code")
        .selectExpr(
            "event_code",
            "other_code",
            "shared_members",
            "shared_members / (audience + other_audience - shared_members) AS overlap",
        )
    )
    return top_k(overlaps, k, [desc("overlap"), "other_code"], by=["event_code"])


def _filter_fair_registrations(registrations: DataFrame) -> DataFrame:
    return filter_valid_member_keys(registrations.filter("event_code IS NOT NULL"))


def _compute_audience_sizes(visits: DataFrame) -> DataFrame:
    return visits.groupBy("event_code").agg(count("*").alias("audience"))


def _count_shared_members(visits: DataFrame) -> DataFrame:
    """Count the members shared by each pair of fairs, omitting pairs with no overlap.

    Each Arrow batch of members is encoded as one bitmap per fair, and the bitmaps are intersected.
    This avoids exploding each member's fairs into pairs, so a member registered for every fair
    costs no more than any other. Each member's list is bounded by the total number of fairs.
    """

    def intersect_bitmaps(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fairs = batch["fairs"].flatten().dictionary_encode()
            row_idx = batch["fairs"].value_parent_indices().to_numpy().astype(np.uint64)
            bitmaps = np.zeros(
                (len(fairs.dictionary), batch.num_rows // 64 + 1), np.uint64
            )
            np.bitwise_or.at(
                bitmaps, (fairs.indices.to_numpy(), row_idx // 64), 1 << row_idx % 64
            )
            for fair_idx, bitmap in enumerate(bitmaps):
                shared_counts = np.bitwise_count(bitmaps & bitmap).sum(
                    axis=1, dtype=np.int64
                )
                shared_counts[fair_idx] = 0
                other_indices = shared_counts.nonzero()[0]
                yield pa.record_batch(
                    {
                        "event_code": fairs.dictionary.take(
                            np.full(len(other_indices), fair_idx)
                        ),
                        "other_code": fairs.dictionary.take(other_indices),
                        "shared": shared_counts[other_indices],
                    }
                )

    return (
        visits.groupBy("member_id")
        .agg(collect_list("event_code").alias("fairs"))
        .filter("size(fairs) > 1")
        .select("fairs")
        .mapInArrow(
            intersect_bitmaps, "event_code string, other_code string, shared bigint"
        )
        .groupBy("event_code", "other_code")
        .agg(F.sum("shared").alias("shared_members"))
    )
