"""Infer registrants' study fields from the interests they listed at fairs."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    when,
)

from fairlead.functions.text import is_answered, split_entries, entry_label
from fairlead.scoring.accounts import labelled_accounts
from fairlead.sources.filters import filter_valid_member_keys
from fairlead.sources.readers import Tables
from fairlead.sources.sampling import hash_bucket
from fairlead.storage.folders import checkpoint

log = logging.getLogger(__name__)

HOLDOUT_PERCENT = 30

# Interests are partly free text. Hashing bounds the size of the model and of each member's list.
INTEREST_BUCKETS = 4_096


def infer_domains(tables: Tables) -> DataFrame:
    """Predict a study field for every registrant outside the training set.

    A naive Bayes model is trained on registrants with a known field, excluding a deterministic
    holdout set that is used to measure accuracy.
    """
    examples = checkpoint(_build_registrant_features(tables))
    training_df = examples.filter("for_training")
    scoring_df = examples.filter("NOT for_training")
    if training_df.isEmpty():
        null_predictions = [
            "string(NULL) AS predicted_domain",
            "double(NULL) AS confidence",
        ]
        return scoring_df.selectExpr("member_id", "known_domain", *null_predictions)

    indexer = StringIndexer(inputCol="known_domain", outputCol="label").fit(training_df)
    stages = [
        HashingTF(
            inputCol="interests", outputCol="features", numFeatures=INTEREST_BUCKETS
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted_domain", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(training_df))
    confidence = array_max(vector_to_array(col("probability")))
    predictions = model.transform(scoring_df).select(
        "member_id", "known_domain", "predicted_domain", confidence.alias("confidence")
    )
    accuracy = predictions.selectExpr(
        "count(known_domain) AS cases",
        "avg(int(known_domain = predicted_domain)) AS accuracy",
    )
    log.info("study field model on held-out profiles: %s", accuracy.first().asDict())
    return predictions


def _build_registrant_features(tables: Tables) -> DataFrame:
    """Return each registrant's known field and hashed interests; the first is hashed separately."""
    exploded_interests = (
        filter_valid_member_keys(tables["registrations"])
        .select(
            "member_id",
            posexplode_outer(split_entries("field_interests")).alias("place", "entry"),
        )
        .withColumn("interest", entry_label("entry"))
    )
    bucket = pmod(F.hash("interest", col("place") == 0), lit(INTEREST_BUCKETS))
    interests = exploded_interests.groupBy("member_id").agg(
        collect_set(when(is_answered("interest"), bucket)).alias("interests")
    )
    known_domains = labelled_accounts(tables).filter(is_answered("domain"))
    known_domains = known_domains.selectExpr("member_id", "domain AS known_domain")
    for_training = isnotnull("known_domain") & (
        hash_bucket("member_id") >= HOLDOUT_PERCENT
    )
    return interests.join(known_domains, "member_id", "left").withColumn(
        "for_training", for_training
    )
