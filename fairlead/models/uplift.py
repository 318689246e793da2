"""Estimate the uplift of a follow-up message on a no-show's attendance at a later fair."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    monthname,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from fairlead.analytics.behaviour import extract_actions
from fairlead.analytics.fairs import build_fair_visits
from fairlead.config import Settings
from fairlead.functions.text import clean_key, parse_flag
from fairlead.functions.times import instant
from fairlead.models import classifier
from fairlead.operators.frames import literal_frame, union_all
from fairlead.operators.skew import lookup_join
from fairlead.scoring.accounts import current_accounts
from fairlead.scoring.eligibility import with_eligibility
from fairlead.sources.filters import filter_valid_member_keys
from fairlead.sources.readers import Tables
from fairlead.sources.sampling import hash_bucket
from fairlead.storage.folders import checkpoint, child, write_parquet

log = logging.getLogger(__name__)

MODEL_NAME = "uplift_model"
METRICS_REPORT_NAME = "uplift_quality"
HOLDOUT_PERCENT = 25

# A message within this many days after the missed fair counts as a follow-up.
FOLLOW_UP_DAYS = 14
# An attendance within this many days after the follow-up period counts as a return.
RETURN_DAYS = 180

_ACTION_KINDS = ("registration", "attendance", "miss", "message", "click", "chat")
_COVARIATES = (
    "acquisition_source",
    "level_id",
    "month",
    *(f"past_{kind}" for kind in _ACTION_KINDS),
)
# Covariates that may moderate the treatment effect.
_MODERATORS = ("past_attendance", "past_message", "past_click", "past_chat")
FEATURES = (*_COVARIATES, "treated", *(f"treated_{name}" for name in _MODERATORS))


def estimate_reengagement_uplift(
    tables: Tables, settings: Settings, folder: str
) -> DataFrame:
    """Predict return probability with and without a follow-up for each member's latest no-show.

    The model is trained on no-shows old enough to have a known outcome, using the follow-up and
    the member's behaviour up to the no-show as features. Follow-ups were not randomized, so
    ``uplift`` is causal only to the extent that this behaviour explains treatment assignment.

    A quarter of the members are held out, and the metrics on their no-shows are logged and saved
    alongside the model. ``in_training`` flags the training examples.
    ``actionable`` flags no-shows for which a follow-up can still be sent: the member is
    contactable, has had none, has not returned, and missed the fair within the follow-up period.
    """
    is_labelled = isnotnull("returned")
    is_holdout = hash_bucket("member_id") < HOLDOUT_PERCENT
    examples = build_no_show_examples(tables, settings).withColumn(
        "in_training", is_labelled & ~is_holdout
    )
    examples = checkpoint(examples)
    as_treated = _with_treatment(examples, col("followed_up"))
    fitted_model = classifier.fit(
        as_treated.filter("in_training"), "returned", FEATURES
    )
    model = classifier.save_and_reload_model(
        examples.sparkSession, fitted_model, folder, MODEL_NAME
    )
    _report_holdout_metrics(
        classifier.predict(model, as_treated.filter(is_labelled & is_holdout)), folder
    )

    latest = examples.filter("is_latest")
    for output_col, treated in {"chance_with": True, "chance_without": False}.items():
        latest = classifier.predict(
            model, _with_treatment(latest, lit(treated)), output_col
        )
    is_recent = datediff(lit(settings.as_of.date()), "missed_on") <= FOLLOW_UP_DAYS
    can_follow_up = expr("contactable AND NOT followed_up AND NOT came_back")
    return latest.select(
        "member_id",
        "missed_on",
        "contactable",
        "followed_up",
        "came_back",
        "in_training",
        (is_recent & can_follow_up).alias("actionable"),
        "chance_with",
        "chance_without",
        expr("chance_with - chance_without AS uplift"),
    )


def _report_holdout_metrics(predictions: DataFrame, folder: str) -> None:
    """Log and save metrics per treatment arm, since uplift is the difference of the two arms."""
    arm_metrics = [
        (
            treated,
            *classifier.evaluate_predictions(
                predictions.filter(col("followed_up") == treated), "returned"
            ),
        )
        for treated in (True, False)
    ]
    schema = "followed_up boolean, cases bigint, observed double, expected double, auc double"
    report = literal_frame(predictions.sparkSession, arm_metrics, schema)
    log.info(
        "%s on held-out cases: %s",
        MODEL_NAME,
        [row.asDict() for row in report.collect()],
    )
    write_parquet(report, child(folder, METRICS_REPORT_NAME))


def build_no_show_examples(tables: Tables, settings: Settings) -> DataFrame:
    """Build one example per member and no-show day. ``returned`` is null until its window ends."""
    member_window = Window.partitionBy("member_id").orderBy("day_number")
    horizon = FOLLOW_UP_DAYS + RETURN_DAYS

    def has_event(kind: str, first_day: int, last_day: int) -> Column:
        return (
            zeroifnull(
                F.sum(kind).over(member_window.rangeBetween(first_day, last_day))
            )
            > 0
        )

    def cumulative_log_count(kind: str) -> Column:
        return floor(log2(F.sum(kind).over(member_window) + 1))

    def last_event_date(kind: str) -> Column:
        return F.max(expr(f"IF({kind} > 0, day, NULL)")).over(
            Window.partitionBy("member_id")
        )

    is_labelled = date_add("day", horizon) < lit(settings.as_of.date())
    no_shows = (
        _daily_activity_counts(tables, settings.as_of)
        .withColumn("day_number", unix_date("day"))
        .withColumns(
            {
                **{
                    f"past_{kind}": cumulative_log_count(kind) for kind in _ACTION_KINDS
                },
                "followed_up": has_event("message", 1, FOLLOW_UP_DAYS),
                "returned": when(
                    is_labelled, has_event("attendance", FOLLOW_UP_DAYS + 1, horizon)
                ),
                "came_back": coalesce(
                    last_event_date("attendance") > col("day"), lit(False)
                ),
                "is_latest": col("day") == last_event_date("miss"),
                "month": monthname("day"),
            }
        )
        .filter("miss > 0")
        .drop("day_number", *_ACTION_KINDS)
        .withColumnRenamed("day", "missed_on")
    )
    accounts = current_accounts(tables["members"])
    accounts = with_eligibility(accounts, settings.as_of, settings.contact).select(
        "member_id",
        "acquisition_source",
        clean_key("level_id").alias("level_id"),
        col("eligible").alias("contactable"),
    )
    return no_shows.join(accounts, "member_id", "left").fillna({"contactable": False})


def _daily_activity_counts(tables: Tables, as_of: datetime) -> DataFrame:
    """Count events of each kind per member and day. The daily grain bounds the rows per member."""
    registrations = tables["registrations"]
    fair_end_times = (
        registrations.filter(parse_flag("showed_up"))
        .groupBy("event_code")
        .agg(F.max("arrived_at").alias("acted_at"))
    )
    missed_visits = build_fair_visits(registrations).filter("NOT attended")
    no_shows = lookup_join(missed_visits, fair_end_times, ["event_code"])
    messages = filter_valid_member_keys(tables["messages"]).withColumnRenamed(
        "sent_at", "acted_at"
    )
    events = [
        extract_actions(tables),
        no_shows.selectExpr("'miss' AS kind", "member_id", "acted_at"),
        messages.selectExpr("'message' AS kind", "member_id", "acted_at"),
    ]
    return (
        union_all(events)
        .filter(col("acted_at") <= instant(as_of))
        .groupBy("member_id", to_date("acted_at").alias("day"))
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in _ACTION_KINDS))
    )


def _with_treatment(examples: DataFrame, followed_up: Column) -> DataFrame:
    treated = followed_up.cast("double")
    interactions = {f"treated_{name}": treated * col(name) for name in _MODERATORS}
    return examples.withColumns({"treated": treated, **interactions})
