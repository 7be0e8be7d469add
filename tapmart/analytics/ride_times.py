"""Ride time and bus speed metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.geo import haversine_distance_m, has_gps_fix
from tapmart.functions.times import seconds_between
from tapmart.operators.dedup import distinct_non_null, filter_not_null
from tapmart.operators.quantiles import compute_distribution, percentile
from tapmart.plans.silver import load_records, load_trips
from tapmart.schemas import UNKNOWN_ID

# Trips above these thresholds indicate bad timestamps or coordinates.
MAX_RIDE_SECONDS = 3 * 3600
MAX_SPEED_KMH = 120

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def ride_seconds() -> Column:
    """Return the duration from tap-in to tap-out in seconds."""
    return seconds_between("tap_in_timestamp", "tap_out_timestamp")


def get_timed_rides(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and ``seconds`` for distinct rides with non-null values and a positive duration."""
    valid_records = records.where("tap_in_timestamp < tap_out_timestamp")
    rides = distinct_non_null(
        valid_records,
        "transaction_id",
        *columns,
        "tap_in_timestamp",
        "tap_out_timestamp",
    )
    return rides.select(*columns, ride_seconds().alias("seconds"))


def filter_known_stop_pairs(df: DataFrame) -> DataFrame:
    """Keep rows where both stop IDs are known, renaming them to ``origin_id`` and ``destination_id``."""
    known_pairs = df.where(
        (F.col("tap_in_id") != UNKNOWN_ID) & (F.col("tap_out_id") != UNKNOWN_ID)
    )
    return known_pairs.withColumnsRenamed(
        {"tap_in_id": "origin_id", "tap_out_id": "destination_id"}
    )


def compute_route_percentiles(records: DataFrame) -> DataFrame:
    """Compute the mean and exact p50, p90 and p99 ride time per corridor and direction."""
    route_keys = ("corridor_id", "direction")
    return (
        compute_distribution(
            get_timed_rides(records, *route_keys), route_keys, "seconds"
        )
        .groupBy(*route_keys)
        .agg(
            F.sum("n_equal").alias("rides"),
            (F.sum(F.col("seconds") * F.col("n_equal")) / F.sum("n_equal")).alias(
                "mean_seconds"
            ),
            *[
                percentile("seconds", percent).alias(f"p{percent}_seconds")
                for percent in (50, 90, 99)
            ],
        )
    )


def estimate_stop_pair_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50 and p95 ride time per stop pair using mergeable sketches."""
    quantiles = F.percentile_approx("seconds", [0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        get_timed_rides(filter_known_stop_pairs(records), "origin_id", "destination_id")
        .groupBy("origin_id", "destination_id")
        .agg(
            F.count("*").alias("rides"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
        )
    )


def compute_hourly_speeds(trips: DataFrame) -> DataFrame:
    """Compute passenger-kilometres and straight-line speed per corridor and hour of day for plausible trips."""
    start = ("tap_in_latitude", "tap_in_longitude")
    end = ("tap_out_latitude", "tap_out_longitude")
    geolocated = filter_not_null(trips, "corridor_id").where(
        has_gps_fix(start) & has_gps_fix(end)
    )
    trip_metrics = geolocated.withColumns(
        {"km": haversine_distance_m(start, end) / 1000, "seconds": ride_seconds()}
    )
    seconds, km = F.col("seconds"), F.col("km")
    return (
        trip_metrics.where(
            (seconds > 0)
            & (seconds <= MAX_RIDE_SECONDS)
            & (km * 3600 <= MAX_SPEED_KMH * seconds)
        )
        .groupBy("corridor_id", F.hour("tap_in_timestamp").alias("hour_of_day"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(km).alias("passenger_km"),
            (F.sum(km) * 3600 / F.sum(seconds)).alias("speed_kmh"),
        )
    )


def ride_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact median and upper percentiles of ride time per corridor and direction."""
    return compute_route_percentiles(load_records(spark, data_dir))


def ride_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p95 ride times per stop pair for timetables and journey planners."""
    return estimate_stop_pair_quantiles(load_records(spark, data_dir))


def corridor_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed per corridor and hour to identify congestion."""
    return compute_hourly_speeds(load_trips(spark, data_dir))
