"""K-means customer clustering, as an alternative to rule-based segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.learning import feature_vector


def customer_clusters(features: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Add a k-means `cluster_id` to `rfm_features`; cluster 0 has the highest spend.

    Frequency and spend are log-transformed so that a few resellers do not dominate the clusters,
    and all three features are standardized to have equal weight.
    """
    scaled_cols = _standardize_features(
        features,
        [
            F.col("recency_days"),
            F.log1p("frequency"),
            F.log1p(F.greatest("monetary", F.lit(0))),
        ],
    )
    if scaled_cols is None:
        return features.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3)
    model = kmeans.fit(features.select(feature_vector(scaled_cols)))
    centroids = sorted(model.clusterCenters(), key=lambda centroid: -centroid[-1])
    distances = [
        F.struct(
            sum(
                (col - float(coord)) ** 2 for col, coord in zip(scaled_cols, centroid)
            ).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return features.withColumn(
        "cluster_id", F.array_min(F.array(*distances))["cluster_id"]
    )


def _standardize_features(
    df: DataFrame, feature_cols: list[Column]
) -> list[Column] | None:
    """Return each feature's z-score (0 if constant), or None if all features are constant."""
    stat_exprs = [
        F.struct(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_pop(col)))
        for col in feature_cols
    ]
    stats = df.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in stats):
        return None
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats)
    ]
