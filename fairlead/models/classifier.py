"""Binary classifier shared by the prediction jobs: logistic regression on hashed features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fairlead.operators.frames import literal_frame, union_all
from fairlead.storage import folders

log = logging.getLogger(__name__)

# Hashing needs no vocabulary, so the model has a fixed size and tolerates unseen values.
NUM_HASHED_FEATURES = 2**14

# L2 penalty on the summed loss. It regularizes rare values and matters less as the data grows.
SHRINKAGE = 10.0


def fit(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit on a boolean label. String and boolean features are categorical; nulls are ignored.

    Identical examples are aggregated into one weighted row, so with low-cardinality features the
    cost per iteration is independent of the input size. One featureless example of each class
    serves as a prior, so that the fit succeeds even on empty or single-class input.
    """
    prior = literal_frame(
        examples.sparkSession, [(False,), (True,)], f"{label_col} boolean"
    )
    weighted_examples = folders.checkpoint(
        union_all([examples.select(label_col, *feature_cols), prior])
        .groupBy(col(label_col).cast("double").alias("label"), *feature_cols)
        .count()
        .sortWithinPartitions("label", *feature_cols)
    )
    (total,) = weighted_examples.agg(F.sum("count")).first()
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=SHRINKAGE / total,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def save_and_reload_model(
    spark: SparkSession, model: PipelineModel, folder: str, name: str
) -> PipelineModel:
    """Save the model as ``name`` in ``folder`` and return the reloaded copy."""
    model_path = folders.claim(spark, folders.child(folder, name))
    model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str = "probability"
) -> Row:
    """Return the number of ``cases``, the ``observed`` and ``expected`` positive rate, and ``auc``.

    The area under the ROC curve is computed from a probability histogram of at most 10,001 bins.
    """
    histogram = predictions.groupBy(F.round(probability_col, 4).alias("chance")).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    cumulative_negatives = F.sum("misses").over(Window.orderBy("chance"))
    return (
        histogram.withColumn("outranked", cumulative_negatives - col("misses") / 2)
        .selectExpr(
            "zeroifnull(sum(hits + misses)) AS cases",
            "sum(hits) / sum(hits + misses) AS observed",
            "sum(chance * (hits + misses)) / sum(hits + misses) AS expected",
            "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS auc",
        )
        .first()
    )


def log_model_metrics(
    model_name: str,
    predictions: DataFrame,
    label_col: str,
    probability_col: str = "probability",
) -> None:
    """Log a model's evaluation metrics on holdout predictions."""
    log.info(
        "%s on held-out cases: %s",
        model_name,
        evaluate_predictions(predictions, label_col, probability_col).asDict(),
    )
