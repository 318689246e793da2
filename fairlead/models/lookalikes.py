"""Build lookalike audiences: accounts similar to those that opted in to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from fairlead.models import classifier
from fairlead.operators.frames import union_all
from fairlead.scoring.accounts import TOPIC_OPT_INS
from fairlead.session import run_concurrently
from fairlead.storage.folders import checkpoint

NUM_FOLDS = 3
FEATURES = ("profile", "level", "domain", "track", "acquisition_source", "age_band")


def build_lookalike_audience(
    accounts: DataFrame, opt_in: str = "optin_finance"
) -> DataFrame:
    """Score each account's ``affinity`` to an opt-in using out-of-fold predictions.

    ``invitable`` flags eligible accounts without the opt-in. They may be invited to opt in; a high
    affinity is never a substitute for consent.

    Args:
        accounts: Current accounts with their labels and eligibility.
    """
    features = [*FEATURES, *(name for name in TOPIC_OPT_INS if name != opt_in)]
    derived_cols = {
        "age_band": expr("string(estimated_age DIV 3)"),
        "fold": pmod(xxhash64("member_id"), lit(NUM_FOLDS)),
        "invitable": col("eligible") & ~col(opt_in),
    }
    examples = checkpoint(
        accounts.withColumns(derived_cols).select(
            "member_id", opt_in, "invitable", "fold", *features
        )
    )

    def score_fold(fold: int) -> DataFrame:
        is_holdout = col("fold") == fold
        model = classifier.fit(examples.filter(~is_holdout), opt_in, features)
        return classifier.predict(model, examples.filter(is_holdout), "affinity")

    scored = union_all(
        run_concurrently(accounts.sparkSession, score_fold, range(NUM_FOLDS))
    )
    classifier.log_model_metrics(f"lookalikes of {opt_in}", scored, opt_in, "affinity")
    return scored.select("member_id", opt_in, "invitable", "affinity")
