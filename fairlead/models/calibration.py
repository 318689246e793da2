"""Calibrate the weights of the three sub-scores against historical responses."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from fairlead.config import Weights
from fairlead.operators.frames import literal_frame
from fairlead.scoring.scores import SUB_SCORES
from fairlead.storage import folders

TABLE_NAME = "score_weights"
SLOPE_NAMES = tuple(name.removeprefix("score_") for name in SUB_SCORES)

# L2 penalty: the weight of each squared slope added to the mean log loss.
SLOPE_PENALTY = 0.0005


def fit_coefficients(responses: DataFrame) -> DataFrame:
    """Return the intercept and slopes of a logistic fit of ``responded`` on sub-scores / 100.

    Sub-scores have low cardinality, so the fit uses their distinct combinations, weighted by count.
    The coefficients are null unless both classes are present.
    """
    weighted_points = folders.checkpoint(
        responses.groupBy("responded", *SUB_SCORES).count()
    )
    num_examples, num_responders = weighted_points.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(sum(count) FILTER (WHERE responded))"
    ).first()
    coefficients = [None] * (1 + len(SLOPE_NAMES))
    if 0 < num_responders < num_examples:
        features = array_to_vector(array(*(col(name) / 100 for name in SUB_SCORES)))
        model = LogisticRegression(
            weightCol="count",
            regParam=2 * SLOPE_PENALTY,
            standardization=False,
            tol=1e-8,
        ).fit(
            weighted_points.select(
                expr("double(responded) label"), features.alias("features"), "count"
            )
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    return literal_frame(
        responses.sparkSession,
        [
            (*term, num_examples, num_responders)
            for term in zip(("intercept", *SLOPE_NAMES), coefficients)
        ],
        "term string, coefficient double, examples bigint, responders bigint",
    )


def save_coefficients(coefficients: DataFrame, folder: str) -> DataFrame:
    """Write the four coefficient rows for ``load_weights`` and return the saved table."""
    return folders.materialize_parquet(
        coefficients.coalesce(1), folders.child(folder, TABLE_NAME)
    )


def load_weights(spark: SparkSession, folder: str) -> Weights:
    """Normalize the saved slopes into score weights, clipping negative slopes to zero.

    Raises:
        ValueError: If no sub-score has a positive slope.
    """
    saved = spark.read.parquet(folders.glob_escape(folders.child(folder, TABLE_NAME)))
    coefficients = dict(saved.select("term", "coefficient").collect())
    slopes = {name: max(coefficients[name] or 0.0, 0.0) for name in SLOPE_NAMES}
    total = sum(slopes.values())
    if total == 0:
        raise ValueError(
            f"the fit in {folder} has no positive slope to take weights from"
        )
    return Weights(**{name: slope / total for name, slope in slopes.items()})
