"""Audit past deliveries against each account's known state at delivery time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from fairlead.compliance.consent import get_account_versions
from fairlead.config import Settings
from fairlead.operators.frames import union_all
from fairlead.operators.skew import (
    find_hot_member_keys,
    with_preceding_aggregates,
    salted_join,
)
from fairlead.scoring.accounts import current_accounts, unpack_account
from fairlead.scoring.eligibility import with_eligibility
from fairlead.sources.csv_files import write_csv
from fairlead.sources.filters import with_member_key
from fairlead.storage import folders

RECALL_LISTS_DIR = "recall_lists"

_DELIVERY_COLUMNS = ("delivery_id", "buyer_id", "member_id")


def audit_deliveries(
    deliveries: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per delivery with its point-in-time ``finding`` and current recall flag.

    The as-of join unions deliveries and account versions into one timeline per member and
    forward-fills the top-ranked version. This avoids joining each delivery to every version of
    its account.
    """
    hot_keys = find_hot_member_keys(deliveries, members)
    unique_deliveries = folders.checkpoint(
        with_member_key(deliveries)
        .select(*_DELIVERY_COLUMNS, "delivered_at", "exclusive")
        .distinct()
    )
    is_verifiable = isnotnull("member_id") & isnotnull("delivered_at")
    events = [
        get_account_versions(members).withColumn("is_delivery", lit(False)),
        unique_deliveries.filter(is_verifiable).selectExpr(
            "*", "delivered_at known_at", "true is_delivery"
        ),
    ]
    timeline = with_preceding_aggregates(
        union_all(events),
        "member_id",
        ["known_at", "is_delivery"],
        hot_keys,
        minima={"account": col("account")},
    )
    accounts_at_delivery = unpack_account(timeline.filter("is_delivery"))
    eligibility_at_delivery = with_eligibility(
        accounts_at_delivery, "delivered_at", settings.contact
    )
    finding = expr("""CASE WHEN consent IS NULL THEN 'no_account'
                WHEN NOT consent THEN 'no_consent'
                WHEN NOT adult THEN 'minor'
                WHEN NOT active THEN 'inactive'
                ELSE 'ok' END AS finding""")
    findings = [
        eligibility_at_delivery.select(*unique_deliveries.columns, finding),
        unique_deliveries.filter(~is_verifiable).withColumn(
            "finding", lit("unverifiable")
        ),
    ]

    accounts = with_eligibility(
        current_accounts(members), settings.as_of, settings.contact
    )
    member_flags = (
        unique_deliveries.groupBy("member_id")
        .agg(expr("min(buyer_id) != max(buyer_id) AS has_several_buyers"))
        .join(accounts.select("member_id", "eligible"), "member_id", "left")
    )
    return salted_join(
        union_all(findings), member_flags, ["member_id"], hot_keys, "left"
    ).selectExpr(
        *_DELIVERY_COLUMNS,
        "finding",
        "member_id IS NOT NULL AND eligible IS NOT TRUE AS recall",
        "(exclusive AND buyer_id IS NOT NULL AND has_several_buyers) IS TRUE AS exclusivity_broken",
    )


def write_recall_lists(
    audit: DataFrame, folder: str, byte_order_mark: bool = False
) -> None:
    """Write the members each buyer must stop contacting as CSV, partitioned by buyer."""
    recalls = audit.filter("recall AND buyer_id IS NOT NULL").select(
        "buyer_id", "member_id"
    )
    sorted_recalls = recalls.distinct().orderBy("buyer_id", "member_id")
    write_csv(
        sorted_recalls,
        folders.child(folder, RECALL_LISTS_DIR),
        ["buyer_id"],
        byte_order_mark,
    )
