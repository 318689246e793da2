"""Predict which registrants will not attend a fair, so that they can be reminded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, isnotnull

from fairlead.analytics.fairs import filter_held_fairs
from fairlead.functions.text import clean_key, parse_flag, null_if_empty
from fairlead.models import classifier
from fairlead.scoring.accounts import current_accounts
from fairlead.scoring.profiles import level_label
from fairlead.sources.filters import filter_valid_member_keys
from fairlead.sources.readers import Tables
from fairlead.storage.folders import checkpoint

MODEL_NAME = "no_show_model"

TICKET_FEATURES = ("category", "registration_type", "visitor_profile", "level")
_ACCOUNT_FEATURES = ("acquisition_source", "level_id", "has_phone")
FEATURES = (*TICKET_FEATURES, *_ACCOUNT_FEATURES, "missed_before", "came_before")

# Added to a member's number of past fairs to shrink rates based on only one or two fairs.
_HISTORY_SMOOTHING = 3


def build_visit_examples(tables: Tables, training_season: str) -> DataFrame:
    """Build one example per member and fair, with ``missed``, ``for_training`` and the features.

    To prevent target leakage, a member's attendance history uses only their other fairs in the
    training season.
    """
    level = level_label(coalesce(null_if_empty("level"), "group_level"))
    visits = (
        filter_valid_member_keys(
            tables["registrations"].filter("event_code IS NOT NULL")
        )
        .withColumn("level", level)
        .groupBy("member_id", "event_code")
        .agg(
            bool_and(~parse_flag("showed_up")).alias("missed"),
            bool_or(col("season").eqNullSafe(training_season)).alias("for_training"),
            *(F.min(name).alias(name) for name in TICKET_FEATURES),
        )
    )
    missed = _leave_one_out_count(col("missed"))
    attended = _leave_one_out_count(~col("missed"))
    smoothed_total = missed + attended + _HISTORY_SMOOTHING
    accounts = current_accounts(tables["members"]).select(
        "member_id",
        "acquisition_source",
        clean_key("level_id").alias("level_id"),
        isnotnull("phone").alias("has_phone"),
    )
    history_features = {
        "missed_before": F.round(missed / smoothed_total, 1),
        "came_before": F.round(attended / smoothed_total, 1),
    }
    return visits.withColumns(history_features).join(accounts, "member_id", "left")


def train_and_predict(tables: Tables, training_season: str, folder: str) -> DataFrame:
    """Train on one season, save the model, and predict no-show probability for the rest."""
    examples = checkpoint(build_visit_examples(tables, training_season))
    model = classifier.fit(examples.filter("for_training"), "missed", FEATURES)
    saved_model = classifier.save_and_reload_model(
        examples.sparkSession, model, folder, MODEL_NAME
    )
    scored = classifier.predict(saved_model, examples.filter("NOT for_training"))
    predictions = checkpoint(
        scored.select("member_id", "event_code", "missed", "probability")
    )
    labelled_predictions = filter_held_fairs(predictions, attended="NOT missed")
    classifier.log_model_metrics(MODEL_NAME, labelled_predictions, "missed")
    return predictions


def _leave_one_out_count(outcome: Column) -> Column:
    """Count the member's training examples with the outcome, excluding the current row."""
    indicator = (col("for_training") & outcome).cast("int")
    return F.sum(indicator).over(Window.partitionBy("member_id")) - indicator
