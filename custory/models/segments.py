"""Segment customers by how often they update their data, from least to most active."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.operators.events import extract_phone_digits, is_kind, drop_null_keys
from custory.plans.staging import stage
from custory.schemas import ATTRIBUTE_KINDS
from custory.sources.tables import Table

FEATURE_COLUMNS = (*(f"{kind}_updates" for kind in ATTRIBUTE_KINDS), "distinct_phones")

_MAX_ITERATIONS = 100

Centroid = list[float]


def count_customer_changes(updates: DataFrame) -> DataFrame:
    """Count updates of each kind and distinct phone numbers per key."""
    deduplicated_df = (
        drop_null_keys(updates)
        .select("record_key", "seq", "kind", extract_phone_digits().alias("phone"))
        .distinct()
    )
    counts_by_kind = (
        F.count_if(is_kind(kind)).alias(f"{kind}_updates") for kind in ATTRIBUTE_KINDS
    )
    return deduplicated_df.groupBy("record_key").agg(
        *counts_by_kind, F.count_distinct("phone").alias("distinct_phones")
    )


def segment_customers(
    updates: DataFrame, output_path: str, num_segments: int = 5
) -> DataFrame:
    """Return `count_customer_changes` with each key's k-means `segment`, numbered from least to most active.

    Writes the centroids to `output_path`. Keys with identical counts are collapsed into one weighted point, so k-means
    iterates over a table that barely grows with the input.
    """
    counts_df = stage(count_customer_changes(updates))
    points_df = stage(
        counts_df.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("customers"))
    )
    centroids = _fit_centroids(points_df, min(num_segments, points_df.count()))
    Table(updates.sparkSession, output_path).publish(
        _compute_cluster_means(points_df, centroids)
    )
    return counts_df.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _log_scaled_features() -> list[Column]:
    return [F.log1p(name) for name in FEATURE_COLUMNS]


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a (distance, segment) struct for each row's nearest centroid, by squared Euclidean distance."""

    def build_candidate(segment: int, centroid: Centroid) -> Column:
        squared_distance = sum(
            (x - c) * (x - c)
            for x, c in zip(_log_scaled_features(), centroid, strict=True)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(segment).alias("segment")
        )

    return F.array_min(
        F.array(
            *(
                build_candidate(segment, centroid)
                for segment, centroid in enumerate(centroids)
            )
        )
    )


def _compute_cluster_means(
    points_df: DataFrame, centroids: list[Centroid]
) -> DataFrame:
    weighted_mean = F.array(
        *(
            F.sum(x * F.col("customers")) / F.sum("customers")
            for x in _log_scaled_features()
        )
    )
    by_segment = points_df.groupBy(
        _nearest_centroid(centroids)["segment"].alias("segment")
    )
    return by_segment.agg(
        F.sum("customers").alias("customers"), weighted_mean.alias("centre")
    )


def _fit_centroids(points_df: DataFrame, num_clusters: int) -> list[Centroid]:
    if num_clusters < 2:
        return [[0.0] * len(FEATURE_COLUMNS)]
    features_df = points_df.withColumn(
        "features", array_to_vector(F.array(*_log_scaled_features()))
    )
    model = KMeans(
        k=num_clusters, weightCol="customers", maxIter=_MAX_ITERATIONS, tol=1e-9, seed=0
    ).fit(features_df)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )
    if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
        return centroids

    # K-means may leave a cluster empty. Reseed it with the point farthest from its centroid and iterate to convergence.
    for _ in range(_MAX_ITERATIONS):
        new_centroids = sorted(
            (
                row.centre
                for row in _compute_cluster_means(points_df, centroids).collect()
            ),
            key=sum,
        )
        if len(new_centroids) < num_clusters:
            new_centroids.append(
                points_df.agg(
                    F.max_by(
                        F.array(*_log_scaled_features()),
                        _nearest_centroid(new_centroids)["distance"],
                    )
                ).first()[0]
            )
        elif new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids
