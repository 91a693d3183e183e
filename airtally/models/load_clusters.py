"""Cluster provinces by their daily load profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import checkpoint_to_shared_storage
from airtally.functions.clock import HOUR, slot_number

_HOURS = range(24)
_MAX_ITERATIONS = 1000
_MAX_ATTEMPTS = 20


def province_load_clusters(notices: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Cluster provinces with k-means on their share of notices in each hour of the day.

    Each ``cluster`` is labelled with its minimum province, and ``distance`` is the Euclidean
    distance from a province's profile to its centroid. Returns fewer than ``n_clusters`` clusters
    only if there are fewer distinct profiles.
    """
    # Seeded initialisation samples rows by position, so sort to be independent of the file layout.
    sorted_profiles = checkpoint_to_shared_storage(
        _build_load_profiles(notices).orderBy("province")
    )
    profiles = sorted_profiles.withColumn("features", array_to_vector("profile"))
    k = min(n_clusters, profiles.select("profile").distinct().count())
    if k < 2:
        assignments = profiles.withColumn("prediction", F.lit(0))
    else:
        assignments = _fit_kmeans(profiles, k).transform(profiles)
    cluster_window = Window.partitionBy("prediction")
    centroid = F.array(
        *(F.avg(F.col("profile")[hour]).over(cluster_window) for hour in _HOURS)
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    return assignments.withColumn("mean", centroid).select(
        "province",
        "total",
        F.min("province").over(cluster_window).alias("cluster"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _build_load_profiles(notices: DataFrame) -> DataFrame:
    hourly_counts = (
        notices.filter(F.isnotnull("started_at"))
        .groupBy(
            "province",
            (slot_number(F.col("started_at"), HOUR) % 24).alias("hour_of_day"),
        )
        .count()
        .groupBy("province")
        .agg(
            F.sum("count").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("hour_of_day", "count"))).alias(
                "counts"
            ),
        )
    )
    profile = F.transform(
        F.lit(list(_HOURS)).cast("array<bigint>"),
        lambda hour: F.coalesce(F.try_element_at("counts", hour), F.lit(0))
        / F.col("total"),
    )
    return hourly_counts.select("province", "total", profile.alias("profile"))


def _fit_kmeans(profiles: DataFrame, k: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=k, seed=seed, tol=0, maxIter=_MAX_ITERATIONS).fit(profiles)
        if model.transform(profiles).select("prediction").distinct().count() == k:
            return model
    raise RuntimeError(
        f"k-means found no {k} non-empty clusters in {_MAX_ATTEMPTS} attempts"
    )
