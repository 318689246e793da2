"""Tests for model accuracy on held-out data and for target leakage in features."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fairlead.functions.times import instant
from fairlead.models import calibration, classifier, clicks, no_shows, personas
from fairlead.operators.frames import literal_frame
from fairlead.plans import modelling
from fairlead.plans.defaults import CLICK_TRAINING_END, SETTINGS
from fairlead.scoring.scores import SUB_SCORES
from fairlead.sources.readers import load_tables
from tests.support import (
    to_multiset,
    get_physical_plan,
    run_reference_sql,
    write_tables,
)


def auc(pdf, label_col, score_col):
    ranks = pdf[score_col].rank()
    n_pos = pdf[label_col].sum()
    return (ranks[pdf[label_col]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(pdf) - n_pos)
    )


def test_no_show_model_is_accurate_and_calibrated(spark, medium_folder, tmp_path):
    predictions_df = modelling.no_show_model(spark, medium_folder, out=str(tmp_path))
    pdf = predictions_df.toPandas()
    metrics = classifier.evaluate_predictions(predictions_df, "missed")
    assert metrics.auc == pytest.approx(auc(pdf, "missed", "probability"), abs=0.001)
    held_fairs_pdf = pdf[~pdf.groupby("event_code").missed.transform("all")]
    assert auc(held_fairs_pdf, "missed", "probability") > 0.62
    assert held_fairs_pdf.probability.mean() == pytest.approx(
        held_fairs_pdf.missed.mean(), abs=0.05
    )
    assert (tmp_path / no_shows.MODEL_NAME).is_dir()


def test_no_show_features_have_no_target_leakage(spark, odd_folder):
    tables = load_tables(spark, odd_folder)
    season = expr("IF(event_code < 'F4', '24/25', '25/26')")

    def build_features(label):
        showed_up = when(season == "25/26", label).otherwise(col("showed_up"))
        df = tables["registrations"].withColumns(
            {"season": season, "showed_up": showed_up}
        )
        return to_multiset(
            no_shows.build_visit_examples(tables | {"registrations": df}, "24/25").drop(
                "missed"
            )
        )

    assert build_features("true") == build_features("false")


def test_click_model_is_accurate_and_calibrated(spark, medium_folder):
    pdf = modelling.click_propensity_model(spark, medium_folder).toPandas()
    expected = [
        (row["message_id"], row["member_id"], row["clicked"])
        for row in run_reference_sql("message_upsert", medium_folder)
        if row["member_id"] and row["sent_at"]
        if CLICK_TRAINING_END <= row["sent_at"] <= SETTINGS.as_of
    ]
    assert to_multiset(zip(pdf.message_id, pdf.member_id, pdf.clicked)) == to_multiset(
        expected
    )
    assert auc(pdf, "clicked", "probability") > 0.66
    assert pdf.probability.mean() == pytest.approx(pdf.clicked.mean(), abs=0.02)


def test_click_features_have_no_target_leakage(spark, odd_folder):
    tables = load_tables(spark, odd_folder)
    messages_df = tables["messages"].dropDuplicates(["message_id"]).checkpoint()
    is_holdout = col("sent_at") >= instant(CLICK_TRAINING_END)

    def build_features(label):
        overrides = {
            c: when(is_holdout, label).otherwise(col(c)) for c in ("opened", "clicked")
        }
        modified_tables = tables | {"messages": messages_df.withColumns(overrides)}
        examples_df = clicks.build_message_examples(
            modified_tables, CLICK_TRAINING_END, SETTINGS.as_of
        )
        return to_multiset(examples_df.drop("clicked"))

    assert build_features("true") == build_features("false")


def test_click_features_are_unchanged_by_hot_key_salting(spark, odd_folder, request):
    args = load_tables(spark, odd_folder), CLICK_TRAINING_END, SETTINGS.as_of
    expected = to_multiset(clicks.build_message_examples(*args))
    request.getfixturevalue("as_if_large")
    salted_df = clicks.build_message_examples(*args)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == expected


def test_lookalike_model_predicts_opt_in_and_flags_invitable_members(
    spark, medium_folder
):
    accounts_pdf = modelling.lookalike_audience(spark, medium_folder).toPandas()
    assert auc(accounts_pdf, "optin_finance", "affinity") > 0.65
    assert to_multiset(
        zip(accounts_pdf.member_id, accounts_pdf.invitable)
    ) == to_multiset(
        (row["member_id"], row["eligible"] and not row["optin_finance"])
        for row in run_reference_sql("accounts", medium_folder)
    )


def test_missing_study_domains_are_imputed(spark, medium_folder):
    profiles_pdf = modelling.missing_domain_model(spark, medium_folder).toPandas()
    sampled_ids = {
        row["member_id"]
        for row in run_reference_sql("member_hash_sample", medium_folder)
    }
    assert sorted(profiles_pdf.member_id) == sorted(
        row["member_id"]
        for row in run_reference_sql("profiles", medium_folder)
        if row["member_id"] in sampled_ids or row["domain"] in (None, "", "(Vide)")
    )
    assert profiles_pdf.confidence.between(0, 1).all()
    holdout_pdf = profiles_pdf.dropna(subset="known_domain")
    assert (holdout_pdf.known_domain == holdout_pdf.predicted_domain).mean() > 0.55


def test_calibration_matches_newton_solution_and_saves_weights(
    spark, small_folder, tmp_path
):
    as_of = SETTINGS.as_of - timedelta(days=28)
    leads = [
        row
        for row in run_reference_sql("responses", small_folder)
        if row["as_of"] == as_of
    ]
    x = np.array([[1, *(lead[name] / 100 for name in SUB_SCORES)] for lead in leads])
    y = np.array([lead["responded"] for lead in leads])
    coefs = np.zeros(4)
    penalty = np.diag([0, 0.001, 0.001, 0.001])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefs))
        hessian = x.T * (p * (1 - p)) @ x / len(y) + penalty
        coefs -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ coefs)

    fit = modelling.calibrated_score_weights(
        spark, small_folder, out=str(tmp_path)
    ).collect()
    expected = dict(zip(("intercept", *calibration.SLOPE_NAMES), coefs))
    assert {row.term: row.coefficient for row in fit} == pytest.approx(
        expected, abs=0.005
    )
    assert {(row.examples, row.responders) for row in fit} == {(len(y), y.sum())}
    slopes = coefs[1:].clip(0)
    weights = calibration.load_weights(spark, str(tmp_path))
    assert weights.intent == pytest.approx(slopes[1] / slopes.sum(), abs=0.005)


def test_persona_clustering_converges_with_low_inertia(spark, medium_folder):
    leads_pdf = modelling.lead_personas(spark, medium_folder).toPandas()
    scores = {
        row["member_id"]: row
        for row in run_reference_sql("score_profiles", medium_folder)
    }
    points = np.array(
        [
            [scores[member_id][name] for name in SUB_SCORES]
            for member_id in leads_pdf.member_id
        ]
    )
    centroids = leads_pdf.groupby("persona")[list(personas.CENTROID_COLUMNS)].first()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == leads_pdf.persona).all()
    for persona, centroid in centroids.iterrows():
        assert (
            np.linalg.norm(points[leads_pdf.persona == persona].mean(axis=0) - centroid)
            < 0.5
        )
    assert squared_distances.min(axis=1).sum() < 0.3 * points.var(axis=0).sum() * len(
        points
    )


@pytest.mark.parametrize("distinct_points", [2, 5, 6])
def test_persona_clusters_are_non_empty_with_few_distinct_points(
    spark, tmp_path, distinct_points
):
    rows = [(str(n), float(n % distinct_points) ** 2, 0.0, 0.0) for n in range(40)]
    schema = ", ".join(["member_id string", *(f"{name} double" for name in SUB_SCORES)])
    leads_df = literal_frame(spark, rows, schema)
    personas.save_centroids(spark, personas.fit_centroids(leads_df), str(tmp_path))
    persona_ids = {
        row.persona
        for row in personas.assign_personas(leads_df, str(tmp_path)).collect()
    }
    assert persona_ids == set(range(1, min(distinct_points, 5) + 1))


def test_turnout_forecast_backtest_is_within_tolerance(spark, medium_folder):
    settings = replace(SETTINGS, as_of=datetime(2026, 1, 12))
    forecasts_df = modelling.fair_turnout_forecast(spark, medium_folder, settings)
    actuals_df = (
        load_tables(spark, medium_folder)["registrations"]
        .groupBy("event_code")
        .agg(
            expr("count(*) final"), expr("count(arrived_at) came"), F.min("arrived_at")
        )
        .where("came > 0")
    )
    metrics_df = forecasts_df.join(actuals_df, "event_code").selectExpr(
        "sum(abs(expected_registrations - final)) / sum(abs(registered_so_far - final))",
        "sum(expected_attendance) / sum(came)",
        "median(abs(datediff(expected_on, `min(arrived_at)`)))",
    )
    relative_mae, attendance_ratio, median_error_days = metrics_df.first()
    assert relative_mae < 0.5
    assert attendance_ratio == pytest.approx(1, abs=0.2)
    assert median_error_days <= 1


def test_turnout_forecast_excludes_stale_fairs_without_attendance(spark, tmp_path):
    def make_registrations(event_code, season, *signup_dates, **extra_fields):
        common = {
            "event_code": event_code,
            "season": season,
            "city": "Lyon",
            **extra_fields,
        }
        return [
            {**common, "registration_id": str(day), "registered_at": day}
            for day in signup_dates
        ]

    attended = {"showed_up": "true", "arrived_at": datetime(2025, 6, 7)}
    registrations = [
        *make_registrations(
            "last year", "24/25", datetime(2025, 4, 1), datetime(2025, 6, 1), **attended
        ),
        *make_registrations("past season", "24/25", datetime(2024, 9, 9)),
        *make_registrations("fizzled out", "25/26", datetime(2025, 10, 1)),
        *make_registrations("coming", "25/26", datetime(2026, 4, 1)),
    ]
    source = write_tables(tmp_path, {"registrations": registrations})
    assert to_multiset(modelling.fair_turnout_forecast(spark, source)) == to_multiset(
        [("coming", "Lyon", date(2026, 6, 6), 1, 2, 2, "previous edition")]
    )


def test_only_recent_unresolved_no_shows_of_contactable_members_are_actionable(
    spark, tmp_path
):
    def make_attendance(member_id, days_ago):
        arrived_at = SETTINGS.as_of - timedelta(days=days_ago)
        return {
            "member_id": member_id,
            "event_code": str(days_ago),
            "arrived_at": arrived_at,
            **attended,
        }

    attended = {"showed_up": "true"}
    days_since_no_show = {
        "open": 14,
        "too late": 15,
        "returned": 14,
        "mailed": 14,
        "no consent": 14,
    }
    registrations = [
        {"member_id": member_id, "event_code": str(days)}
        for member_id, days in days_since_no_show.items()
    ]
    registrations += [
        make_attendance("host", 14),
        make_attendance("host", 15),
        make_attendance("returned", 2),
    ]
    tables = {
        "registrations": registrations,
        "members": [
            {"member_id": member_id, "consent": "true"}
            for member_id in list(days_since_no_show)[:4]
        ],
        "messages": [{"member_id": "mailed", "sent_at": SETTINGS.as_of}],
    }
    estimates_df = modelling.reengagement_uplift(spark, write_tables(tmp_path, tables))
    actionable = dict(estimates_df.select("member_id", "actionable").collect())
    assert actionable == {
        member_id: member_id == "open" for member_id in days_since_no_show
    }


@pytest.mark.parametrize("effect", [0.0, 0.3])
def test_uplift_recovers_known_effect_despite_confounding(spark, tmp_path, effect):
    # Synthetic no-shows. Engaged members get more follow-ups and have a higher baseline return rate.
    rng = random.Random(0)
    fair_start = datetime(2025, 3, 1, 10)
    attended = {
        "showed_up": "true",
        "event_code": "later",
        "arrived_at": fair_start + timedelta(days=60),
    }
    registrations = [
        {
            "member_id": "host",
            **attended,
            "event_code": "missed",
            "arrived_at": fair_start,
        }
    ]
    messages, chats = [], []
    for member_id in map(str, range(4_000)):
        engaged = rng.random() < 0.5
        followed_up = rng.random() < (0.8 if engaged else 0.2)
        registrations.append({"member_id": member_id, "event_code": "missed"})
        if engaged:
            chats.append(
                {"member_id": member_id, "created_at": fair_start - timedelta(days=9)}
            )
        if followed_up:
            messages.append(
                {"member_id": member_id, "sent_at": fair_start + timedelta(days=3)}
            )
        if rng.random() < 0.15 + 0.4 * engaged + effect * followed_up:
            registrations.append({"member_id": member_id, **attended})
    tables = {"registrations": registrations, "messages": messages, "chats": chats}
    source = write_tables(tmp_path / "in", tables)
    estimates_pdf = modelling.reengagement_uplift(
        spark, source, out=str(tmp_path)
    ).toPandas()
    assert len(estimates_pdf) == 4_000
    assert estimates_pdf.uplift.mean() == pytest.approx(effect, abs=0.06)
    arms = spark.read.parquet(str(tmp_path / "uplift_quality")).collect()
    assert sum(arm.cases for arm in arms) == (~estimates_pdf.in_training).sum() > 900
    assert all(arm.expected == pytest.approx(arm.observed, abs=0.06) for arm in arms)
