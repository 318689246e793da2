"""Personas: clusters of leads with similar freshness, intent and completeness."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_list, struct

from fairlead.operators.frames import literal_frame
from fairlead.scoring.scores import SUB_SCORES
from fairlead.session import run_concurrently
from fairlead.storage import folders

TABLE_NAME = "persona_centres"
NUM_PERSONAS = 5
CENTROID_COLUMNS = tuple(name.replace("score_", "centre_") for name in SUB_SCORES)

# k-means finds a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
MAX_INITIALIZATIONS = 30

Centroid = tuple[float, float, float]


def fit_centroids(leads: DataFrame, k: int = NUM_PERSONAS) -> list[Centroid]:
    """Return the centroids of ``k`` non-empty clusters, or all distinct points if there are fewer.

    Sub-scores have low cardinality, so k-means uses their distinct combinations, weighted by count.
    """
    weighted_points = folders.checkpoint(leads.groupBy(*SUB_SCORES).count())
    first_points = weighted_points.select(*SUB_SCORES).take(k + 1)
    if len(first_points) <= k:
        return sorted(map(tuple, first_points), reverse=True)
    vectors = weighted_points.select(
        array_to_vector(array(*SUB_SCORES)).alias("features"), "count"
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="count", seed=seed, maxIter=200, tol=0.05).fit(
            vectors
        )

    for first_seed in range(0, MAX_INITIALIZATIONS, NUM_INITIALIZATIONS):
        models = run_concurrently(
            leads.sparkSession,
            fit_kmeans,
            range(first_seed, first_seed + NUM_INITIALIZATIONS),
        )
        if valid_models := [
            model for model in models if min(model.summary.clusterSizes) > 0
        ]:
            best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
            return sorted(
                (tuple(c.tolist()) for c in best_model.clusterCenters()), reverse=True
            )
    raise RuntimeError(
        f"{MAX_INITIALIZATIONS} starts of k-means all left a persona without leads"
    )


def save_centroids(spark: SparkSession, centroids: list[Centroid], folder: str) -> None:
    """Save the centroids, numbered from 1, so that new leads can be assigned later."""
    schema = "persona int, " + ", ".join(f"{name} double" for name in CENTROID_COLUMNS)
    rows = [(persona, *centroid) for persona, centroid in enumerate(centroids, 1)]
    folders.write_parquet(
        literal_frame(spark, rows, schema), folders.child(folder, TABLE_NAME)
    )


def assign_personas(leads: DataFrame, folder: str) -> DataFrame:
    """Assign each lead to the nearest saved persona and include that persona's centroid."""
    saved = leads.sparkSession.read.parquet(
        folders.glob_escape(folders.child(folder, TABLE_NAME))
    )
    centroids = saved.agg(collect_list(struct(*saved.columns))).scalar()
    distance = " + ".join(
        f"pow({s} - centre.{c}, 2)" for s, c in zip(SUB_SCORES, CENTROID_COLUMNS)
    )
    nearest = (
        f"array_min(transform(centres, centre -> struct({distance}, centre AS centre)))"
    )
    return (
        leads.withColumn("centres", centroids)
        .selectExpr("member_id", f"{nearest}.centre AS nearest")
        .select("member_id", "nearest.*")
    )
