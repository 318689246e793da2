"""Forecast final registrations and attendance for upcoming fairs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    mode,
    regexp_substr,
    row_number,
    to_date,
    when,
    zeroifnull,
)

from fairlead.config import get_season
from fairlead.functions.text import parse_flag, null_if_empty
from fairlead.functions.times import instant
from fairlead.storage.folders import checkpoint

# Fairs recur in a city on the same weekday a year later.
SEASONAL_PERIOD = timedelta(weeks=52)

# Prior weight, in registrations, that shrinks a city's show rate towards the overall rate.
SHOW_RATE_SMOOTHING = 50

# A current-season fair with no sign-ups for longer than this is considered closed.
MAX_INACTIVE_DAYS = 90


def forecast_turnout(registrations: DataFrame, as_of: datetime) -> DataFrame:
    """Forecast turnout for each upcoming fair: one with registrations but no arrivals by ``as_of``.

    A fair with no arrivals is excluded once its season has passed or its sign-ups have ended.

    Registrations contain no fair dates, so a city's upcoming fairs are matched, in opening order,
    with those it held over the past year. A matched fair is expected to gain as many registrations
    as its predecessor did from the same point on (``basis`` is ``previous edition``). An unmatched
    fair uses the growth factor of all held fairs at the same age (``all fairs``), or keeps its
    current count if none was open for as long (``none``). Attendance applies the city's show rate.

    Only data up to ``as_of`` is used, so passing an earlier timestamp runs a backtest.
    """
    a_year_ago = (as_of - SEASONAL_PERIOD).date()
    curves = checkpoint(_build_signup_curves(registrations, as_of))
    fairs = _summarize_fairs(curves, gain_after=a_year_ago)
    held_fairs = fairs.filter("held_on IS NOT NULL")
    days_open = datediff(lit(as_of.date()), "opened_on")
    upcoming_fairs = _with_sequence_number(
        fairs.filter(_is_upcoming(as_of)), "opened_on"
    ).select("event_code", "city", "turn", "registrations", days_open.alias("age"))
    predecessors = _with_sequence_number(
        held_fairs.filter(col("held_on") > a_year_ago), "held_on"
    ).select(
        "city",
        "turn",
        "gain",
        date_add("held_on", SEASONAL_PERIOD.days).alias("expected_on"),
    )
    forecast = expr(
        "coalesce(registrations + gain, round(registrations * growth), registrations)"
    )
    basis = (
        when(isnotnull("gain"), "previous edition")
        .when(isnotnull("growth"), "all fairs")
        .otherwise("none")
    )
    return (
        _with_show_rate(upcoming_fairs, held_fairs)
        .join(predecessors, ["city", "turn"], "left")
        .join(_compute_growth_factors(curves, held_fairs), "age", "left")
        .select(
            "event_code",
            "city",
            "expected_on",
            col("registrations").alias("registered_so_far"),
            forecast.cast("bigint").alias("expected_registrations"),
            F.round(forecast * col("show_rate"))
            .cast("bigint")
            .alias("expected_attendance"),
            basis.alias("basis"),
        )
    )


def _is_upcoming(as_of: datetime) -> Column:
    current_season = get_season(as_of)
    season = coalesce("season", lit(current_season))
    is_active = datediff(lit(as_of.date()), "last_signup_on") <= MAX_INACTIVE_DAYS
    return isnull("held_on") & (
        (season > current_season) | ((season == current_season) & is_active)
    )


def _build_signup_curves(registrations: DataFrame, as_of: datetime) -> DataFrame:
    """Count distinct registrations and their arrivals per fair and sign-up day."""
    cutoff = instant(as_of)
    arrival = when(
        parse_flag("showed_up") & (col("arrived_at") <= cutoff), to_date("arrived_at")
    )
    return (
        registrations.dropna(subset=["event_code", "registration_id"])
        .filter(col("registered_at") <= cutoff)
        .groupBy("event_code", "registration_id")
        .agg(
            to_date(F.min("registered_at")).alias("day"),
            F.min(arrival).alias("arrived_on"),
            F.min(null_if_empty("city")).alias("city"),
            F.min(regexp_substr("season", lit(r"^\d\d/\d\d\z"))).alias("season"),
        )
        .groupBy("event_code", "day")
        .agg(
            count("*").alias("signups"),
            count("arrived_on").alias("arrivals"),
            F.min("arrived_on").alias("held_on"),
            *_mode_aggregates("city", "season"),
        )
    )


def _summarize_fairs(curves: DataFrame, gain_after: date) -> DataFrame:
    """Aggregate to one row per fair; ``gain`` counts the registrations after ``gain_after``."""
    return curves.groupBy("event_code").agg(
        *_mode_aggregates("city", "season"),
        F.min("day").alias("opened_on"),
        F.max("day").alias("last_signup_on"),
        F.min("held_on").alias("held_on"),
        F.sum("signups").alias("registrations"),
        F.sum("arrivals").alias("arrivals"),
        F.sum(when(col("day") > gain_after, col("signups")).otherwise(0)).alias("gain"),
    )


def _mode_aggregates(*columns: str) -> list[Column]:
    return [mode(name, deterministic=True).alias(name) for name in columns]


def _with_sequence_number(fairs: DataFrame, date_col: str) -> DataFrame:
    city_window = Window.partitionBy("city").orderBy(date_col, "event_code")
    return fairs.withColumn("turn", row_number().over(city_window))


def _with_show_rate(upcoming_fairs: DataFrame, held_fairs: DataFrame) -> DataFrame:
    overall_rate = held_fairs.selectExpr("sum(arrivals) / sum(registrations)").scalar()
    city_totals = held_fairs.groupBy("city").agg(
        F.sum("arrivals").alias("came"), F.sum("registrations").alias("registered")
    )
    smoothed_arrivals = zeroifnull("came") + overall_rate * SHOW_RATE_SMOOTHING
    show_rate = smoothed_arrivals / (zeroifnull("registered") + SHOW_RATE_SMOOTHING)
    return upcoming_fairs.join(city_totals, "city", "left").select(
        *upcoming_fairs.columns, show_rate.alias("show_rate")
    )


def _compute_growth_factors(curves: DataFrame, held_fairs: DataFrame) -> DataFrame:
    """Compute final / cumulative registrations per day since opening, over held fairs then open."""
    open_days = held_fairs.filter("opened_on <= held_on").selectExpr(
        "event_code",
        "registrations",
        "posexplode(sequence(opened_on, held_on)) AS (age, day)",
    )
    cumulative_signups = F.sum("signups").over(
        Window.partitionBy("event_code").orderBy("age")
    )
    return (
        open_days.join(curves, ["event_code", "day"], "left")
        .withColumn("so_far", cumulative_signups)
        .groupBy("age")
        .agg(expr("sum(registrations) / sum(so_far) AS growth"))
    )
