"""Model training and inference jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fairlead.analytics.score_checks import RESPONSE_WINDOW, with_response
from fairlead.config import Settings
from fairlead.models import (
    calibration,
    clicks,
    lookalikes,
    no_shows,
    personas,
    study_fields,
    turnout,
    uplift,
)
from fairlead.plans.defaults import (
    CLICK_TRAINING_END,
    NO_SHOW_TRAINING_SEASON,
    SETTINGS,
)
from fairlead.plans.inputs import (
    SourceLike,
    resolve_output_folder,
    load_scoring_tables,
    load_unranked_leads,
)
from fairlead.scoring.accounts import labelled_accounts
from fairlead.scoring.eligibility import with_eligibility
from fairlead.scoring.history import score_profiles_as_of
from fairlead.scoring.scores import SUB_SCORES
from fairlead.sources.readers import load_table, load_tables
from fairlead.sources.schemas import DIMENSIONS, KEYED_TABLES
from fairlead.storage.folders import checkpoint


def calibrated_score_weights(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Fit sub-score weights on the last four weeks of responses and save the coefficients.

    Returns the intercept and three coefficients of a logistic regression. Later runs can score with
    weights proportional to the coefficients.
    """
    tables = load_scoring_tables(spark, source, needs=["loaded_at"])
    as_of_times = [settings.as_of - RESPONSE_WINDOW]
    leads = score_profiles_as_of(tables, as_of_times, settings).filter("eligible")
    coefficients = calibration.fit_coefficients(
        with_response(leads, tables, as_of_times)
    )
    return calibration.save_coefficients(
        coefficients, resolve_output_folder(spark, out)
    )


def no_show_model(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    training_season: str = NO_SHOW_TRAINING_SEASON,
) -> DataFrame:
    """Train and save a no-show model on one season, then score the other seasons.

    Returns one row per member and fair with the no-show probability, used to target reminders. Logs
    evaluation metrics for fairs already held.
    """
    tables = load_tables(
        spark, source, ["registrations", "members"], no_shows.TICKET_FEATURES
    )
    return no_shows.train_and_predict(
        tables, training_season, resolve_output_folder(spark, out)
    )


def click_propensity_model(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
    train_before: datetime = CLICK_TRAINING_END,
) -> DataFrame:
    """Train and save a click propensity model, then score recent messages.

    Features include the journey, the topic and the member's prior engagement. Logs evaluation
    metrics for the recent messages.
    """
    tables = load_tables(
        spark, source, ["messages", "members"], ["journey_id", "service", "topic"]
    )
    return clicks.train_and_predict(
        tables, train_before, settings.as_of, resolve_output_folder(spark, out)
    )


def lookalike_audience(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Score each account's similarity to the accounts that opted in to finance offers.

    Used to target opt-in invitations. Scores are out-of-fold: each account is scored by a model
    trained without it.
    """
    tables = load_tables(spark, source, ["members", *DIMENSIONS])
    accounts = with_eligibility(
        labelled_accounts(tables), settings.as_of, settings.contact
    )
    return lookalikes.build_lookalike_audience(accounts)


def missing_domain_model(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Impute missing study fields from registrants' stated interests.

    Also returns the holdout registrants with their known field, and logs the holdout accuracy.
    """
    tables = load_tables(spark, source, ["registrations", "members", "dim_domain"])
    return study_fields.infer_domains(tables)


def lead_personas(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Cluster leads into five personas by their sub-scores and save the centroids.

    Classes rank leads on a single scale, whereas personas distinguish types of lead, such as
    high-intent but inactive ones.
    """
    leads = checkpoint(
        load_unranked_leads(spark, source, settings).select("member_id", *SUB_SCORES)
    )
    folder = resolve_output_folder(spark, out)
    personas.save_centroids(spark, personas.fit_centroids(leads), folder)
    return personas.assign_personas(leads, folder)


def fair_turnout_forecast(
    spark: SparkSession, source: SourceLike, settings: Settings = SETTINGS
) -> DataFrame:
    """Forecast the date, final registrations and attendance of each upcoming fair.

    Each fair is compared with the previous year's edition at the same time before the event. Set an
    earlier ``settings.as_of`` to run a backtest.
    """
    registrations = load_table(spark, source, "registrations", needs=["arrived_at"])
    return turnout.forecast_turnout(registrations, settings.as_of)


def reengagement_uplift(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Estimate the uplift of a follow-up on each no-show's probability of attending later.

    Used to target follow-ups among the rows marked as actionable. Past follow-ups were not
    randomised, so the estimate may be confounded by behaviour that the model does not control for.
    Holdout evaluation metrics are logged and saved.
    """
    tables = load_tables(spark, source, KEYED_TABLES, needs=["arrived_at"])
    return uplift.estimate_reengagement_uplift(
        tables, settings, resolve_output_folder(spark, out)
    )
