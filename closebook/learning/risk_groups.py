"""Cluster instruments by mean return and volatility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.runtime import materialize
from closebook.schemas import SERIES_KEY

_FEATURES = ("mean_return", "volatility")
_MAX_ATTEMPTS = 10


def cluster_risk_profiles(
    returns_df: DataFrame, k: int = 5, min_returns: int = 20
) -> DataFrame:
    """Assign each series a k-means ``cluster`` on standardised ``mean_return`` and ``volatility``.

    Clusters are numbered from 0 by ascending mean volatility. If there are at most ``k`` distinct
    profiles, each forms its own cluster.
    """
    profiles_df = materialize(
        returns_df.groupBy(*SERIES_KEY)
        .agg(
            F.count("daily_return").alias("n_returns"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("volatility"),
        )
        .where(F.col("n_returns") >= min_returns)
        .drop("n_returns")
    )
    feature_array = F.array(*_FEATURES)
    if profiles_df.select(feature_array).distinct().count() <= k:
        clustered_df = profiles_df.withColumn("group", feature_array)
    else:
        clustered_df = _k_means(profiles_df, k)

    # There are at most ``k`` centroids, so the unpartitioned window is safe.
    centroids_df = clustered_df.groupBy("group").agg(
        *(F.avg(name).alias(name) for name in _FEATURES)
    )
    cluster_id = F.row_number().over(Window.orderBy("volatility", "mean_return")) - 1
    cluster_ids_df = centroids_df.select("group", cluster_id.alias("cluster"))
    return clustered_df.join(F.broadcast(cluster_ids_df), "group").select(
        *SERIES_KEY, *_FEATURES, "cluster"
    )


def _k_means(profiles_df: DataFrame, k: int) -> DataFrame:
    """Add the k-means prediction as ``group``, retrying with a new seed if any cluster is empty."""
    stats = profiles_df.agg(
        *(F.struct(F.avg(name), F.stddev(name)) for name in _FEATURES)
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, stats)
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    for seed in range(_MAX_ATTEMPTS):
        k_means = KMeans(k=k, predictionCol="group", maxIter=200, tol=1e-3, seed=seed)
        model = k_means.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df)
    raise RuntimeError(
        f"k-means found no {k} non-empty groups in {_MAX_ATTEMPTS} attempts."
    )
