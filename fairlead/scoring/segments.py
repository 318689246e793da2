"""Lead segmentation by life moment and recency bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from fairlead.functions.reuse import reusable
from fairlead.functions.text import contains_any_keyword
from fairlead.functions.times import AsOfTime, elapsed_days

LIFE_MOMENTS = (
    "financial_entry",
    "housing_transition",
    "coaching",
    "orientation_decision",
    "undifferentiated",
)

# Lowercase keywords used to infer a life moment from the study field or level.
FINANCE_FIELDS = ("banque", "finance", "assurance", "comptab")
HOUSING_FIELDS = ("logement", "immobilier")
SCHOOL_LEVELS = (
    "terminale",
    "première",
    "seconde",
    "3ème",
    "4ème",
    "lycée",
    "bts",
    "bac+1",
)

# Maps each life moment to its topic opt-in column, if it has one.
MOMENT_OPT_INS = {
    "financial_entry": "optin_finance",
    "housing_transition": "optin_housing",
    "coaching": "optin_coaching",
}

# Inclusive upper bound of each recency bucket, in days since the last interaction.
RECENCY_BUCKETS = {
    "0-7d": 7,
    "8-30d": 30,
    "31-90d": 90,
    "91-365d": 365,
    "365d+": 99_999,
}
OLDEST_BUCKET = "365d+"


@reusable
def life_moment() -> Column:
    """Return the first matching life moment. Declared interests take priority over inferred ones."""
    has_orientation_signal = (col("chatbot_sessions") > 0) | contains_any_keyword(
        "level_label", SCHOOL_LEVELS
    )
    return (
        when(
            col("optin_finance") | contains_any_keyword("domain", FINANCE_FIELDS),
            "financial_entry",
        )
        .when(
            col("optin_housing") | contains_any_keyword("domain", HOUSING_FIELDS),
            "housing_transition",
        )
        .when(col("optin_coaching"), "coaching")
        .when(has_orientation_signal, "orientation_decision")
        .otherwise("undifferentiated")
    )


@reusable
def recency_bucket(as_of: AsOfTime) -> Column:
    """Bucket the last interaction time. Nulls map to the oldest bucket and future times to null."""
    days_inactive = elapsed_days("last_interaction_at", as_of)
    bucket = when(days_inactive.isNull(), OLDEST_BUCKET).when(days_inactive < 0, None)
    for label, max_days in RECENCY_BUCKETS.items():
        bucket = bucket.when(days_inactive <= max_days, label)
    return bucket
