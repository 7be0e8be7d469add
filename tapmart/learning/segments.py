"""Rider segmentation using k-means on each card's ride count and time-of-travel features."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.times import is_weekend
from tapmart.operators.dedup import distinct_non_null
from tapmart.plans.silver import load_records
from tapmart.sources.scratch import materialize

# Inclusive hour-of-day range of each peak period.
MORNING_HOURS, EVENING_HOURS = (5, 8), (16, 19)

_SEED, _MAX_ITERATIONS, _TOLERANCE = 7, 200, 1e-3


def build_travel_features(records_df: DataFrame) -> DataFrame:
    """Count each card's distinct ``rides`` and compute the share taken in each peak period and on weekends."""
    hour = F.hour("tap_in_timestamp")
    periods = {
        "morning_share": hour.between(*MORNING_HOURS),
        "evening_share": hour.between(*EVENING_HOURS),
        "weekend_share": is_weekend("tap_in_timestamp"),
    }
    shares = [
        (F.count_if(in_period) / F.count("*")).alias(name)
        for name, in_period in periods.items()
    ]
    rides_df = distinct_non_null(records_df, "card_id", "tap_in_timestamp")
    return rides_df.groupBy("card_id").agg(F.count("*").alias("rides"), *shares)


def segment_cards(records_df: DataFrame, k: int = 5) -> DataFrame:
    """Extend ``build_travel_features`` with a ``segment_no``, numbering clusters by ascending ride count."""
    features_df = materialize(build_travel_features(records_df))
    scaled_features = _standardize_features(
        features_df,
        [
            F.log("rides"),
            *map(F.col, ("morning_share", "evening_share", "weekend_share")),
        ],
    )
    points_df = materialize(features_df.groupBy(scaled_features.alias("point")).count())
    centroids = sorted(_fit_centroids(points_df, k))
    distances = _squared_distances(F.col("point"), centroids)
    nearest_index = (F.array_position(distances, F.array_min(distances)) - 1).cast(
        "int"
    )
    return (
        features_df.withColumn("point", scaled_features)
        .withColumn("segment_no", nearest_index)
        .drop("point")
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    feature_stats = zip(features, stats, strict=True)
    return F.array(
        *[
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in feature_stats
        ]
    )


def _fit_centroids(points_df: DataFrame, k: int) -> list[list[float]]:
    """Fit ``k`` centroids to distinct, count-weighted points, or return the points if there are at most ``k``."""
    head_rows = points_df.take(k + 1)
    if len(head_rows) <= k:
        return [row.point for row in head_rows]
    kmeans = KMeans(
        k=k,
        seed=_SEED,
        initSteps=k,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        weightCol="count",
    )
    model = kmeans.fit(
        points_df.select(array_to_vector("point").alias("features"), "count")
    )
    return np.array(model.clusterCenters()).tolist()


def _squared_distances(point: Column, centroids: list[list[float]]) -> Column:
    distances = [
        sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
        for centroid in centroids
    ]
    return F.array(*distances).cast("array<double>")


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five rider segments by ride count and time of travel."""
    return segment_cards(load_records(spark, data_dir))
