"""Cluster runs into types by distance, pace and pace variability."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import literal, literals, named
from stridelake.sources.scratch import materialize

# Features are log-transformed, so doubling the distance has the same effect for short and long runs.
FEATURES = {
    "z_distance": "ln(distance_m)",
    "z_pace": "ln(avg_pace_s_per_km)",
    "z_variability": "log1p(km_pace_stddev_s)",
}

Centroids = list[list[float]]


def build_run_features(runs: DataFrame, split_metrics: DataFrame) -> DataFrame:
    """Return standardised features for every valid run with positive moving time and at least two full kilometres."""
    log_features = materialize(
        runs.filter("is_valid_run AND moving_time_s > 0")
        .join(split_metrics.filter("km_pace_stddev_s IS NOT NULL"), "activity_id")
        .select("activity_id", *named(**FEATURES))
    )
    stats = log_features.agg(
        *named(
            **{name: f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES}
        )
    ).first()
    z_scores = {
        name: f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in zip(FEATURES, stats)
    }
    return log_features.select("activity_id", *named(**z_scores))


def fit_centroids(features: DataFrame, n_clusters: int = 5, seed: int = 1) -> Centroids:
    """Return k-means centroids sorted by run distance, or the distinct points if there are at most `n_clusters`."""
    distinct_points = features.select(*FEATURES).distinct().take(n_clusters + 1)
    if len(distinct_points) <= n_clusters:
        return sorted(map(list, distinct_points))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        features
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=5e-3).fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _centroids_to_sql(centroids: Centroids) -> str:
    return f"CAST(array({', '.join(f'array({literals(centroid)})' for centroid in centroids)}) AS ARRAY<ARRAY<DOUBLE>>)"


def centroids_to_df(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """Convert the centroids to a DataFrame for storage, with one row per cluster."""
    coordinates = {name: f"centre[{index}]" for index, name in enumerate(FEATURES)}
    exploded = spark.sql(
        f"SELECT posexplode({_centroids_to_sql(centroids)}) AS (cluster_id, centre)"
    )
    return exploded.select("cluster_id", *named(**coordinates))


def assign_clusters(features: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid."""
    squared_distance = " + ".join(
        f"pow({name} - centre[{index}], 2)" for index, name in enumerate(FEATURES)
    )
    nearest_id = f"array_min(transform({_centroids_to_sql(centroids)}, (centre, id) -> struct({squared_distance}, id))).id"
    return features.select("*", *named(cluster_id=nearest_id))
