"""Cluster outfalls by discharge frequency, discharge duration and offline time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.times import HOUR, MINUTE
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize_and_count

CLUSTER_FEATURES = {
    "n_discharges": "count_if(state = 'discharging')",
    "mean_min": f"avg(stop - start) FILTER (WHERE state = 'discharging') / {MINUTE}",
    "offline_hours": f"sum(IF(state = 'offline', stop - start, 0)) / {HOUR}",
}


def cluster_monitors(periods: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``CLUSTER_FEATURES`` and k-means cluster of each monitor that has discharged.

    Features are log-transformed and standardised for clustering. Clusters are numbered from 0 by
    ascending discharge frequency. There are fewer than ``k`` clusters only if there are fewer than
    ``k`` distinct feature vectors.
    """
    monitors, n_monitors = materialize_and_count(
        periods.groupBy(*MONITOR_KEY)
        .agg(*aliased_exprs(**CLUSTER_FEATURES))
        .where("n_discharges > 0")
    )
    if not n_monitors:
        return monitors.selectExpr("*", "0 AS cluster_no")
    log_features = monitors.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, CLUSTER_FEATURES)))
    )
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features")
    scaled = scaler.fit(log_features).transform(log_features)
    model = KMeans(k=k, seed=0, maxIter=100, tol=0.01).fit(scaled)
    points = scaled.withColumn("point", vector_to_array("features"))
    centroids = reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return _assign_clusters(points, centroids).select(*monitors.columns, "cluster_no")


def reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Replace each empty cluster's centroid with the ``point`` farthest from its nearest centroid."""
    while True:
        clusters = _assign_clusters(points, centroids).groupBy("cluster_no")
        farthest = dict(
            clusters.agg(
                *aliased_exprs(farthest="max(struct(distance, point))")
            ).collect()
        )
        centroids = [
            centroid
            for cluster_no, centroid in enumerate(sorted(centroids))
            if cluster_no in farthest
        ]
        distance, point = max(farthest.values())
        if len(centroids) == k or not distance:
            return centroids
        centroids.append(point)


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's sorted index as ``cluster_no``, and the squared ``distance`` to it."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - {value}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in sorted(centroids)
    )
    candidates = (
        f"struct({d} AS distance, {n} AS cluster_no)" for n, d in enumerate(distances)
    )
    return points.selectExpr(
        "*", f"inline(array(array_min(array({', '.join(candidates)}))))"
    )
