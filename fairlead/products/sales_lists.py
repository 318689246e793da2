"""Sales lists: leads that are safe to sell now, and a forecast of upcoming leads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by, struct, to_date

from fairlead.analytics.mailings import get_first_unsubscribes
from fairlead.config import Settings
from fairlead.functions.times import to_interval, instant, parse_time
from fairlead.scoring.profiles import join_member_tables

LEAD_COLUMNS = ("member_id", "lead_order", "lead_class", "composite_score")
LOOK_AHEAD_DAYS = 90


def sellable_leads(
    leads: DataFrame, contact_groups: DataFrame, messages: DataFrame
) -> DataFrame:
    """Deduplicate to the top lead per contact group, excluding groups with any unsubscribe.

    Accounts that share an email or phone reach the same person, whose lead should be sold only
    once, and never after an opt-out. ``duplicates`` counts the group's other leads.
    """
    accounts = join_member_tables(
        contact_groups, leads.select(*LEAD_COLUMNS), get_first_unsubscribes(messages)
    )
    return (
        accounts.groupBy("group_id")
        .agg(
            min_by(struct(*LEAD_COLUMNS), "lead_order").alias("best"),
            count("lead_order").alias("leads"),
            count("unsubscribes").alias("unsubscribed"),
        )
        .filter("leads > 0 AND unsubscribed = 0")
        .selectExpr("best.*", "leads - 1 AS duplicates")
    )


def coming_of_age(
    scored: DataFrame, settings: Settings, days: int = LOOK_AHEAD_DAYS
) -> DataFrame:
    """Count otherwise eligible registrants who turn 18 within ``days``, by date and life moment.

    Sales uses this to forecast lead supply. Only counts are returned, as these members are minors.
    """
    born_at = parse_time("birth_date", settings.contact.birth_notations)
    adult_at = born_at + to_interval(timedelta(days=settings.contact.adult_days))
    return (
        scored.filter("consent AND active AND NOT adult")
        .filter(adult_at <= instant(settings.as_of + timedelta(days=days)))
        .groupBy(to_date(adult_at).alias("contactable_on"), "life_moment")
        .agg(count("*").alias("new_leads"))
    )
