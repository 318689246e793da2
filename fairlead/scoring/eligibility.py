"""Contact eligibility checks based on account consent, age and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fairlead.config import ContactRules
from fairlead.functions.reuse import reusable
from fairlead.functions.text import strip
from fairlead.functions.times import AsOfTime, elapsed_days, parse_time

DAYS_PER_YEAR = 365.25

# Placeholder values that indicate a missing account status.
UNKNOWN_STATUSES = ("", "nan")


def with_eligibility(
    accounts_df: DataFrame, as_of: AsOfTime, rules: ContactRules
) -> DataFrame:
    """Add ``adult``, ``active``, ``eligible`` and ``estimated_age`` to accounts or profiles.

    The three flags are never null. A profile without an account has no consent, so it is never
    eligible. Email unsubscribes are not considered here.
    """
    return accounts_df.withColumns(_eligibility_columns(as_of, rules))


def estimated_age(age_days: Column) -> Column:
    """Convert an age in days to years using the average year length, truncating toward zero."""
    return (age_days / DAYS_PER_YEAR).cast("bigint")


def is_active(status: Column | str, rules: ContactRules) -> Column:
    """Check whether the account status allows contact. The result is never null."""
    allowed_statuses = (
        rules.active_status,
        *(UNKNOWN_STATUSES if rules.allow_unknown_status else ()),
    )
    return coalesce(strip(status), lit("")).isin(*allowed_statuses)


@reusable
def _eligibility_columns(as_of: AsOfTime, rules: ContactRules) -> dict[str, Column]:
    age_days = elapsed_days(parse_time("birth_date", rules.birth_notations), as_of)
    adult = coalesce(age_days >= rules.adult_days, lit(rules.allow_unknown_age))
    active = is_active("status", rules)
    return {
        "adult": adult,
        "active": active,
        "eligible": col("consent").eqNullSafe(True) & active & adult,
        "estimated_age": estimated_age(age_days),
    }
