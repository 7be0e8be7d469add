"""Validate taps against the route plan and stop register, and suggest corrections to the taps or the plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import any_of, most_frequent, sum_if
from tapmart.functions.geo import (
    Position,
    haversine_distance_m,
    has_gps_fix,
    is_valid_position,
)
from tapmart.operators.dedup import keep_first, filter_not_null
from tapmart.operators.proximity import join_within_radius
from tapmart.plans.silver import load_records, load_trips, unpivot_taps
from tapmart.schemas import UNKNOWN_ID
from tapmart.sources.catalog import read_source

_ROUTE_STOP_KEY = ["corridor_id", "direction", "sequence"]
_TAP_AT = ("latitude", "longitude")
_STOP_AT = ("stop_lat", "stop_lon")


def validate_tap_routes(records: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Count incomplete, unplanned, matched and wrong-stop taps per corridor and tap role."""
    taps = unpivot_taps(
        filter_not_null(records, "corridor_id"),
        "id",
        "sequence",
        keep=["corridor_id", "direction"],
    )
    status = (
        F.when(
            any_of(
                F.col(column).isNull() for column in ("id", "sequence", "direction")
            ),
            "incomplete",
        )
        .when(F.col("stop_id").isNull(), "unplanned")
        .when(F.col("stop_id") == F.col("id"), "matched")
        .otherwise("wrong_stop")
    )
    statuses = ("incomplete", "unplanned", "matched", "wrong_stop")
    return (
        taps.groupBy(*_ROUTE_STOP_KEY, "tap_role", "id")
        .count()
        .join(_get_planned_stops(route_stops), _ROUTE_STOP_KEY, "left")
        .groupBy("corridor_id", "tap_role")
        .agg(
            F.sum("count").alias("taps"),
            *[sum_if(status == name, "count").alias(name) for name in statuses],
        )
    )


def suggest_route_amendments(
    records: DataFrame, route_stops: DataFrame, min_taps: int = 3
) -> DataFrame:
    """Suggest adding or replacing a planned stop where the observed stop differs from the route plan.

    The observed stop must have a majority of the taps at that point on the route, and at least ``min_taps``.
    """
    taps = filter_not_null(
        unpivot_taps(records, "id", "sequence", keep=["corridor_id", "direction"]),
        *_ROUTE_STOP_KEY,
    )
    tap_counts = (
        taps.where(~F.col("id").isin("", UNKNOWN_ID))
        .groupBy(*_ROUTE_STOP_KEY, "id")
        .count()
    )
    observed_stops = tap_counts.groupBy(*_ROUTE_STOP_KEY).agg(
        most_frequent("id", "count").alias("observed_stop_id"),
        F.max("count").alias("taps"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    return (
        observed_stops.where((F.col("taps") >= min_taps) & (F.col("share") > 0.5))
        .join(_get_planned_stops(route_stops), _ROUTE_STOP_KEY, "left")
        .where(~F.col("stop_id").eqNullSafe(F.col("observed_stop_id")))
        .withColumn(
            "amendment", F.when(F.isnull("stop_id"), "add").otherwise("replace")
        )
        .withColumnsRenamed({"sequence": "stop_seq", "stop_id": "planned_stop_id"})
    )


def validate_tap_positions(
    records: DataFrame, stop_register: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Count taps by position status for each stop with registered coordinates.

    A tap has no GPS fix, is at the stop, has latitude and longitude swapped, or is elsewhere. If a stop
    is registered more than once, any of its positions counts as a match.
    """
    readings = unpivot_taps(records, "id", *_TAP_AT).groupBy("id", *_TAP_AT).count()
    stop_positions = (
        stop_register.where(has_gps_fix(_STOP_AT))
        .selectExpr("stop_id AS id", *_STOP_AT)
        .distinct()
    )

    def is_near_stop(position: Position) -> Column:
        return F.bool_or(
            is_valid_position(position)
            & (haversine_distance_m(position, _STOP_AT) <= radius_m)
        )

    status = (
        F.when(
            F.expr(
                "latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)"
            ),
            "no_fix",
        )
        .when(is_near_stop(_TAP_AT), "at_stop")
        .when(is_near_stop(_TAP_AT[::-1]), "swapped")
        .otherwise("elsewhere")
    )
    classified_df = (
        readings.join(stop_positions, "id")
        .groupBy(*readings.columns)
        .agg(status.alias("verdict"))
    )
    statuses = ("no_fix", "at_stop", "swapped", "elsewhere")
    return classified_df.groupBy(F.col("id").alias("station_id")).agg(
        F.sum("count").alias("taps"),
        *[sum_if(F.col("verdict") == name, "count").alias(name) for name in statuses],
    )


def find_nearest_stops(
    trips: DataFrame, stop_register: DataFrame, radius_m: float = 250
) -> DataFrame:
    """Find the nearest registered stop within ``radius_m``, if any, for taps with a position but no usable stop id."""
    taps = unpivot_taps(trips, "id", *_TAP_AT, keep=["transaction_id"])
    unmatched_taps = taps.where(
        (F.coalesce("id", F.lit(UNKNOWN_ID)) == UNKNOWN_ID) & is_valid_position(_TAP_AT)
    )
    # Distance ties are broken by stop id, so only the lowest id at each position is needed.
    valid_stops = filter_not_null(stop_register, "stop_id").where(
        is_valid_position(_STOP_AT)
    )
    stops = valid_stops.groupBy(*_STOP_AT).agg(F.min("stop_id").alias("stop_id"))
    candidates = join_within_radius(
        unmatched_taps, _TAP_AT, stops, _STOP_AT, radius_m, "left"
    )
    candidates = candidates.select(
        "transaction_id", "tap_role", "stop_id", "distance_m"
    )
    return keep_first(
        candidates, ["transaction_id", "tap_role"], ["distance_m", "stop_id"]
    )


def _get_planned_stops(route_stops: DataFrame) -> DataFrame:
    return route_stops.selectExpr(
        "corridor_id", "direction", "stop_seq AS sequence", "stop_id"
    ).distinct()


def route_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every tap's corridor, direction, sequence number and stop against the planned route."""
    return validate_tap_routes(
        load_records(spark, data_dir), read_source(spark, data_dir, "route_stops")
    )


def route_plan_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stops to add or replace in the route plan based on observed taps."""
    return suggest_route_amendments(
        load_records(spark, data_dir), read_source(spark, data_dir, "route_stops")
    )


def reader_position_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops whose taps report incorrect coordinates, which the station dimension would use uncorrected."""
    return validate_tap_positions(
        load_records(spark, data_dir), read_source(spark, data_dir, "stop_register")
    )


def nearest_stop_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registered stop for each tap whose stop id is null or the unknown placeholder."""
    return find_nearest_stops(
        load_trips(spark, data_dir), read_source(spark, data_dir, "stop_register")
    )
