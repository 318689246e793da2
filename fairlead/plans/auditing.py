"""Compliance audit jobs for age, consent and lead deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairlead.compliance import ages, consent, deliveries
from fairlead.config import Settings
from fairlead.plans.defaults import SETTINGS
from fairlead.plans.inputs import SourceLike, resolve_output_folder
from fairlead.scoring.accounts import current_accounts
from fairlead.sources.readers import load_table, load_tables
from fairlead.storage.folders import checkpoint, child, materialize_parquet


def age_check_audit(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    notations: Sequence[str] = ages.AUDIT_DATE_FORMATS,
) -> DataFrame:
    """Find contactable accounts that may belong to minors, by trying every birth date format.

    Returns one row per eligible account, with the number of valid parses of its birth date, the
    resulting ages, and an audit finding. Birth dates are not returned.
    """
    accounts = current_accounts(load_table(spark, source, "members"))
    return ages.audit_ages(accounts, settings, notations)


def consent_history(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Write an SCD Type 2 history of each account's consent, opt-ins and status.

    Validity intervals use load times, so they reflect the warehouse state at each point in time.
    The table contains no contact data and is overwritten on each run.
    """
    members = load_table(spark, source, "members", needs=["loaded_at"])
    history = consent.consent_history(members, settings.contact)
    return materialize_parquet(
        history, child(resolve_output_folder(spark, out), "consent_history")
    )


def delivery_audit(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Check each delivered lead against the consent, age and status known at delivery time.

    Also finds leads sold as exclusive but delivered to another buyer too, and writes a recall list
    per buyer of the members who may no longer be contacted.
    """
    tables = load_tables(
        spark, source, ["lead_deliveries", "members"], needs=["loaded_at"]
    )
    audit = checkpoint(deliveries.audit_deliveries(*tables.values(), settings))
    deliveries.write_recall_lists(
        audit, resolve_output_folder(spark, out), byte_order_mark
    )
    return audit
