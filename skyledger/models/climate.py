"""K-means clustering of cities by climate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from skyledger.functions.weather import is_plausible
from skyledger.schemas import CITY_COLUMNS
from skyledger.sources.scratch import materialize

_MEASURES = ("temperature", "humidity", "windspeed")
_MEANS = [f"avg_{name}" for name in _MEASURES]
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def climate_groups(
    observations_df: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each city's mean temperature, humidity and wind speed, and its k-means ``cluster``.

    The means are standardized before clustering, and all cities are weighted equally. The result
    has fewer than ``n_clusters`` clusters only if there are fewer distinct feature vectors.
    """
    city_means_df = materialize(
        observations_df.filter(is_plausible(*_MEASURES))
        .groupBy(*CITY_COLUMNS)
        .agg(*(avg(name).alias(mean_col) for name, mean_col in zip(_MEASURES, _MEANS)))
    )
    agg_exprs = (struct(avg(mean_col), stddev_pop(mean_col)) for mean_col in _MEANS)
    n_cities, *moments = city_means_df.agg(count("*"), *agg_exprs).collect()[0]
    if not n_cities:
        return city_means_df.withColumn("cluster", lit(0))
    scaled_cols = (
        (col(mean_col) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for mean_col, (mean, stddev) in zip(_MEANS, moments)
    )
    points_df = city_means_df.withColumn("point", array(*scaled_cols))
    estimator = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.005)
    model = estimator.fit(
        points_df.select(array_to_vector(col("point")).alias("features"))
    )
    centroids = _reseed_empty_clusters(
        points_df,
        [centroid.tolist() for centroid in model.clusterCenters()],
        n_clusters,
    )
    return points_df.withColumn(
        "cluster", _nearest_centroid(centroids)["cluster"]
    ).drop("point")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` id."""
    candidates = []
    for cluster, centroid in enumerate(centroids):
        distance = sum(
            (col("point")[axis] - coord) ** 2 for axis, coord in enumerate(centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster).alias("cluster"))
        )
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: list[list[float]], n_clusters: int
) -> list[list[float]]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while True:
        assigned_df = points_df.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).select("point", "nearest.*")
        farthest = F.max(struct("distance", "point")).alias("worst")
        clusters = assigned_df.groupBy("cluster").agg(farthest).collect()
        centroids = [centroids[row.cluster] for row in sorted(clusters)]
        distance, point = max(row.worst for row in clusters)
        if len(centroids) >= n_clusters or distance <= _MIN_STDDEV**2:
            return centroids
        centroids.append(point)
