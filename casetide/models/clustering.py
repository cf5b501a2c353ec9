"""Cluster municipalities by curve shape."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.models.forecaster import SEED
from casetide.runtime import materialize, create_small_dataframe

_MAX_ATTEMPTS = 10
_MAX_ITERATIONS = 1000
_CLUSTER_SCHEMA = "_found int, cluster int, cluster_size bigint, _centre array<double>"


def cluster_curves(points: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means on ``curve`` to convergence and add cluster, cluster_size and distance columns.

    Produces ``num_clusters`` non-empty clusters, capped at the number of distinct curves. Clusters
    are numbered from 1, ordered by their minimum ``municipality`` value.
    """
    points = materialize(points).withColumn("_vector", array_to_vector("curve"))
    k = points.select("curve").distinct().limit(num_clusters).count()
    for attempt in range(_MAX_ATTEMPTS):
        assignments, centroids = _fit_predict_kmeans(points, k, SEED + attempt)
        cluster_stats = (
            assignments.groupBy("_found")
            .agg(F.min("municipality"), F.count("*"))
            .collect()
        )
        if len(cluster_stats) == k:
            break
    else:
        raise RuntimeError(
            f"k-means left a cluster empty from each of {_MAX_ATTEMPTS} starts"
        )

    numbered_clusters = enumerate(
        sorted(cluster_stats, key=lambda row: row[1]), start=1
    )
    cluster_lookup = create_small_dataframe(
        points.sparkSession,
        [
            (index, number, size, centroids[index])
            for number, (index, _, size) in numbered_clusters
        ],
        _CLUSTER_SCHEMA,
    )
    squared_diffs = F.zip_with(
        "curve", "_centre", lambda value, centroid: (value - centroid) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        assignments.join(F.broadcast(cluster_lookup), "_found")
        .withColumn("distance", distance)
        .drop("_found", "_centre", "_vector", "curve")
    )


def _fit_predict_kmeans(
    points: DataFrame, k: int, seed: int
) -> tuple[DataFrame, list[list[float]]]:
    if k < 2:
        return points.withColumn("_found", F.lit(0)), [
            row.curve for row in points.take(1)
        ]
    model = KMeans(
        k=k,
        featuresCol="_vector",
        predictionCol="_found",
        initSteps=k,
        maxIter=_MAX_ITERATIONS,
        tol=1e-9,
        seed=seed,
    ).fit(points)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"k-means did not settle within {_MAX_ITERATIONS} iterations"
        )
    return model.transform(points), [
        centroid.tolist() for centroid in model.clusterCenters()
    ]
