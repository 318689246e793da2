"""Predict whether a member will click a message."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    rint,
    when,
    zeroifnull,
)

from fairlead.functions.times import instant, month_start
from fairlead.maintenance.stores import merge_message_rows
from fairlead.models import classifier
from fairlead.operators.skew import busy_keys, salted_join
from fairlead.scoring.accounts import TOPIC_OPT_INS, current_accounts
from fairlead.sources.readers import Tables
from fairlead.storage.folders import checkpoint

MODEL_NAME = "click_model"
FEATURES = ("journey", "service", "topic_and_opt_ins", "click_habit", "open_habit")


def build_message_examples(
    tables: Tables, train_before: datetime, as_of: datetime
) -> DataFrame:
    """Build the features, ``clicked`` and ``for_training`` for each message sent by ``as_of``.

    To prevent target leakage, a member's open and click rates use only the training messages of
    earlier months.
    """
    message_cols = ("member_id", "journey_id", "sent_at", "service", "topic")
    for_training = col("sent_at") < instant(train_before)
    period = when(for_training, month_start("sent_at")).otherwise(lit(date.max))
    messages = checkpoint(
        merge_message_rows(tables["messages"], message_cols)
        .filter(isnotnull("member_id") & (col("sent_at") <= instant(as_of)))
        .withColumns({"for_training": for_training, "period": period})
        .drop("sent_at", "unsubscribed", "source_rows")
    )
    opt_ins = current_accounts(tables["members"]).select("member_id", *TOPIC_OPT_INS)
    member_features = (
        messages.groupBy("member_id", "period")
        .agg(
            count("*").alias("sent"),
            *(count_if(c).alias(c) for c in ("opened", "clicked")),
        )
        .select(
            "member_id",
            "period",
            _historical_log_rate("clicked").alias("click_habit"),
            _historical_log_rate("opened").alias("open_habit"),
        )
        .join(opt_ins, "member_id", "left")
    )
    return (
        salted_join(
            messages,
            member_features,
            ["member_id", "period"],
            busy_keys(messages, "member_id"),
        )
        .withColumn("journey", col("journey_id").cast("string"))
        .withColumn("topic_and_opt_ins", concat_ws("/", "topic", *TOPIC_OPT_INS))
        .select("message_id", "member_id", "clicked", "for_training", *FEATURES)
    )


def train_and_predict(
    tables: Tables, train_before: datetime, as_of: datetime, folder: str
) -> DataFrame:
    """Train on earlier messages, save the model, and predict click probability for later ones."""
    examples = checkpoint(build_message_examples(tables, train_before, as_of))
    model = classifier.fit(examples.filter("for_training"), "clicked", FEATURES)
    saved_model = classifier.save_and_reload_model(
        examples.sparkSession, model, folder, MODEL_NAME
    )
    predictions = classifier.predict(saved_model, examples.filter("NOT for_training"))
    classifier.log_model_metrics(MODEL_NAME, predictions, "clicked")
    return predictions.select("message_id", "member_id", "clicked", "probability")


def _historical_log_rate(event_col: str) -> Column:
    """Return the log of the member's past rate (smoothed towards 0.1), to the nearest 0.25."""
    member_window = Window.partitionBy("member_id").orderBy("period")
    preceding = member_window.rowsBetween(Window.unboundedPreceding, -1)
    engaged, sent = (
        zeroifnull(F.sum(name).over(preceding)) for name in (event_col, "sent")
    )
    return rint(log((engaged + 1) / (sent + 10)) * 4) / 4
