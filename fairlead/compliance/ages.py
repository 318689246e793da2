"""Identify contactable accounts that may belong to minors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    size,
    when,
)

from fairlead.config import Settings
from fairlead.functions.text import null_if_empty, strip
from fairlead.functions.times import TIME_FORMATS, elapsed_days, parse_time_candidates
from fairlead.scoring.eligibility import estimated_age, with_eligibility

#: Date formats used by the age check, plus others that users enter in the form.
AUDIT_DATE_FORMATS = (*TIME_FORMATS, "yyyy-MM-dd HH:mm", "d.M.yyyy", "d-M-yyyy")


def audit_ages(
    accounts: DataFrame, settings: Settings, formats: Sequence[str] = AUDIT_DATE_FORMATS
) -> DataFrame:
    """Classify each eligible account by parsing its birth date with every matching format.

    The regular age check uses the first match and lets unparseable dates pass. Here ``finding``
    is ``missing`` or ``unreadable`` if nothing parses, ``adult`` or ``minor`` if all parsed dates
    agree on that, and ``doubtful`` otherwise.
    """
    eligible = with_eligibility(accounts, settings.as_of, settings.contact).filter(
        "eligible"
    )
    birth_dates = array_distinct(
        array_compact(array(*parse_time_candidates("birth_date", formats)))
    )
    min_age_days = elapsed_days(array_max("times"), settings.as_of)
    max_age_days = elapsed_days(array_min("times"), settings.as_of)
    finding = (
        when(null_if_empty(strip("birth_date")).isNull(), "missing")
        .when(size("times") == 0, "unreadable")
        .when(min_age_days >= settings.contact.adult_days, "adult")
        .when(max_age_days < settings.contact.adult_days, "minor")
        .otherwise("doubtful")
    )
    return eligible.withColumn("times", birth_dates).select(
        "member_id",
        finding.alias("finding"),
        size("times").alias("readings"),
        estimated_age(min_age_days).alias("lowest_age"),
        estimated_age(max_age_days).alias("highest_age"),
    )
