"""Peak passenger load reports for corridors, route segments and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.functions.columns import most_frequent, zero_if_null
from tapmart.functions.times import date_of, hour_start
from tapmart.operators.dedup import distinct_non_null, filter_not_null
from tapmart.operators.reshape import unpivot_roles
from tapmart.operators.timeline import (
    count_in_forward_window,
    compute_hourly_peak_concurrency,
)
from tapmart.plans.silver import load_records, load_trips, unpivot_taps
from tapmart.schemas import UNKNOWN_ID
from tapmart.sources.catalog import read_source

_ROUTE_KEYS = ("corridor_id", "direction")


def compute_segment_loads(records: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Count passengers on the segment after each route stop, in total and in its busiest clock hour.

    To avoid exploding rides into one row per stop, each ride emits +1 at its origin and -1 at its
    destination. The running sum along the route gives the load for each span between consecutive deltas.
    """
    seq_cols = ("tap_in_sequence", "tap_out_sequence")
    rides = distinct_non_null(
        records, "transaction_id", *_ROUTE_KEYS, *seq_cols, "tap_in_timestamp"
    )
    rides = rides.where("tap_in_sequence < tap_out_sequence").withColumn(
        "hour", hour_start("tap_in_timestamp")
    )
    endpoints = [
        {"span_start": col, "change": F.lit(delta)}
        for col, delta in zip(seq_cols, (1, -1), strict=True)
    ]
    deltas = unpivot_roles(rides, endpoints, [*_ROUTE_KEYS, "hour"]).groupBy(
        *_ROUTE_KEYS, "hour", "span_start"
    )
    route_window = Window.partitionBy(*_ROUTE_KEYS, "hour").orderBy("span_start")
    spans = (
        deltas.agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "load": F.sum("change").over(route_window),
                "span_end": F.lead("span_start").over(route_window),
            }
        )
        .where(F.col("load") > 0)
        .groupBy(F.struct(*_ROUTE_KEYS).alias("route"), "span_start", "span_end")
        .agg(
            F.sum("load").alias("total"),
            F.max("load").alias("peak"),
            most_frequent("hour", "load").alias("hour"),
        )
    )
    seq = F.col("stop_seq")
    in_span = (
        (F.col("route") == F.struct(*_ROUTE_KEYS))
        & (F.col("span_start") <= seq)
        & (seq < F.col("span_end"))
    )
    return (
        route_stops.distinct()
        .join(spans, in_span, "left")
        .groupBy(*_ROUTE_KEYS, "stop_seq", "stop_id")
        .agg(
            zero_if_null(F.sum("total")).alias("passengers"),
            most_frequent("hour", "peak").alias("peak_hour_start"),
            zero_if_null(F.max("peak")).alias("peak_passengers"),
        )
    )


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per corridor and date, measured at each tap-in."""
    valid_trips = filter_not_null(trips, "corridor_id").where(
        "tap_in_timestamp < tap_out_timestamp"
    )
    return (
        compute_hourly_peak_concurrency(
            valid_trips, "corridor_id", "tap_in_timestamp", "tap_out_timestamp"
        )
        .groupBy("corridor_id", date_of("hour").alias("date_key"))
        .agg(
            F.sum("starts").alias("boardings"),
            F.max("peak").alias("peak_on_board"),
            most_frequent("peak_at", "peak").alias("peak_at"),
        )
    )


def compute_crowding_peaks(records: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Find each known stop's sliding window with the most tap-ins and tap-outs. Windows start at a tap."""
    taps = unpivot_taps(records, "id", "timestamp", keep=["transaction_id"]).where(
        F.col("id") != UNKNOWN_ID
    )
    return (
        count_in_forward_window(
            distinct_non_null(taps, *taps.columns), "id", "timestamp", window_minutes
        )
        .groupBy(F.col("id").alias("station_id"))
        .agg(
            F.sum("events").alias("taps"),
            F.max("ahead").alias("peak_taps"),
            most_frequent("timestamp", "ahead").alias("peak_start"),
        )
    )


def corridor_segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passenger load on each segment between stops, to show where buses are fullest."""
    return compute_segment_loads(
        load_records(spark, data_dir), read_source(spark, data_dir, "route_stops")
    )


def passengers_on_board_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent passengers per corridor and day, for fleet sizing."""
    return compute_peak_concurrent_trips(load_trips(spark, data_dir))


def stop_crowding_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the busiest 15-minute sliding window for each stop."""
    return compute_crowding_peaks(load_records(spark, data_dir))
