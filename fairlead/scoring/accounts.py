"""Deduplicate site accounts to their current version and resolve dimension ids to labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnotnull, struct, when

from fairlead.functions.reuse import reusable
from fairlead.functions.text import clean_key, parse_flag, strip
from fairlead.operators.skew import broadcast_if_small
from fairlead.scoring.totals import merge_totals
from fairlead.sources.filters import filter_valid_member_keys
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import DIMENSIONS, SCHEMAS

TOPIC_OPT_INS = ("optin_finance", "optin_housing", "optin_coaching")

_RAW_ACCOUNT_FIELDS = [
    c for c in SCHEMAS["members"].columns_of_type("string") if c != "member_id"
]

ACCOUNT_TYPE = f"""struct<
    undated: boolean, before_epoch: interval day to second, consents: boolean,
    {", ".join(f"{name}: string" for name in _RAW_ACCOUNT_FIELDS)}, created_at: timestamp_ntz>"""


def account_versions(members: DataFrame) -> DataFrame:
    """Pack each row with a valid key into an ``account`` struct that sorts by precedence.

    The latest ``created_at`` sorts first. Ties prefer the version without consent, so conflicting
    records never make a member contactable. The raw values break any remaining ties, so the
    result does not depend on row order.
    """
    return filter_valid_member_keys(members).select(
        "member_id", "loaded_at", _account_struct()
    )


def unpack_account(df: DataFrame) -> DataFrame:
    """Unpack the ``account`` struct. Flags become booleans, null only if ``account`` is null."""
    return df.withColumns(_account_columns()).drop("account")


def current_accounts(members: DataFrame) -> DataFrame:
    """Return the current version of each account, without mixing fields across versions."""
    return unpack_account(merge_totals(account_versions(members)))


def deduplicate_dimension(dimension: DataFrame) -> DataFrame:
    """Keep the minimum label for each id. A ``label_count`` above 1 indicates a conflict."""
    return (
        dimension.select(clean_key("id").alias("id"), "label")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min("label").alias("label"), count_distinct("label").alias("label_count")
        )
    )


def with_dimension_labels(accounts: DataFrame, tables: Tables) -> DataFrame:
    """Replace the id of each dimension in ``tables`` with its label, or null if unmatched."""
    for table, column in DIMENSIONS.items():
        if table in tables:
            join_key = f"{column}_id"
            labels = deduplicate_dimension(tables[table]).selectExpr(
                f"id {join_key}", f"label {column}"
            )
            accounts = accounts.withColumn(join_key, clean_key(join_key))
            accounts = accounts.join(broadcast_if_small(labels), join_key, "left").drop(
                join_key
            )
    return accounts


def labelled_accounts(tables: Tables) -> DataFrame:
    """Return the current accounts with labels from the dimensions present in ``tables``."""
    return with_dimension_labels(current_accounts(tables["members"]), tables)


@reusable
def _account_struct() -> Column:
    return struct(
        expr("created_at IS NULL AS undated"),
        expr("TIMESTAMP_NTZ '1970-01-01' - created_at AS before_epoch"),
        parse_flag(strip("consent")).alias("consents"),
        *_RAW_ACCOUNT_FIELDS,
        "created_at",
    ).alias("account")


@reusable
def _account_columns() -> dict[str, Column]:
    return {
        **{
            name: expr(f"account.{name}")
            for name in ("created_at", *_RAW_ACCOUNT_FIELDS)
        },
        **{
            name: when(isnotnull("account"), parse_flag(f"account.{name}"))
            for name in TOPIC_OPT_INS
        },
        "consent": col("account.consents"),
    }
