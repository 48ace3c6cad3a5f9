"""K-means clustering on a small set of standardized features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.concurrency import run_parallel

# A single initialization can waste a centroid on a few outliers, so keep the best of several.
NUM_INITIALIZATIONS = 3

# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.03


def fit_clusters(df: DataFrame, features: Sequence[str], k: int) -> Column:
    """Fit up to ``k`` clusters and return an expression for the index of the nearest centroid.

    Features must be non-null SQL expressions. Each is scaled to mean 0 and variance 1, and
    constant features are ignored. Clusters are numbered in ascending order of the first feature.
    """
    stats_exprs = (
        f"array(avg({feature}), stddev_pop({feature}))" for feature in features
    )
    scaled_features = [
        f"(({feature}) - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in zip(
            features, df.selectExpr(*stats_exprs).first()
        )
        if stddev
    ]
    if not scaled_features:
        return F.lit(0)

    features_df = df.select(
        array_to_vector(F.expr(f"array({', '.join(scaled_features)})")).alias(
            "features"
        )
    )
    fit_tasks = {
        f"seed {seed}": partial(KMeans(k=k, tol=TOLERANCE, seed=seed).fit, features_df)
        for seed in range(NUM_INITIALIZATIONS)
    }
    models = run_parallel(df.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    def squared_distance(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({feature} - {coord!r}D, 2)"
            for feature, coord in zip(scaled_features, centroid)
        )

    candidates = (
        f"({squared_distance(centroid)} AS distance, {cluster_id} AS number)"
        for cluster_id, centroid in enumerate(
            sorted(centroid.tolist() for centroid in best_model.clusterCenters())
        )
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).number")
