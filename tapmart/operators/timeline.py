"""Time-series counts per key, partitioned by clock hour to reduce skew from hot keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapmart.functions.columns import most_frequent, zero_if_null
from tapmart.functions.times import (
    MICROS_PER_SECOND,
    hour_start,
    micros_between,
    midnight_literal,
)
from tapmart.operators.reshape import unpivot_roles

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE


def compute_hourly_peak_concurrency(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute the hourly peak number of overlapping ``[start_col, end_col)`` intervals per key.

    Returns one row per key and ``hour`` in which an interval starts, with the number of ``starts``, the
    ``peak`` concurrency across those start times, and ``peak_at``, the earliest one to reach the peak.
    """
    boundaries = [
        {"at": start_col, "starts": F.lit(1), "change": F.lit(1)},
        {"at": end_col, "starts": F.lit(0), "change": F.lit(-1)},
    ]
    sums = [F.sum("starts").alias("starts"), F.sum("change").alias("change")]
    deltas = (
        unpivot_roles(intervals, boundaries, keep=[key])
        .groupBy(key, "at")
        .agg(*sums)
        .withColumn("hour", hour_start("at"))
    )

    running_change = F.sum("change").over(Window.partitionBy("hour", key).orderBy("at"))
    hourly = (
        deltas.withColumn("rise", F.when(F.col("starts") > 0, running_change))
        .groupBy("hour", key)
        .agg(
            *sums,
            F.max("rise").alias("rise"),
            most_frequent("at", "rise").alias("peak_at"),
        )
    )
    preceding_hours = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak = zero_if_null(F.sum("change").over(preceding_hours)) + F.col("rise")
    return hourly.select(key, "hour", "starts", peak.alias("peak"), "peak_at").where(
        F.col("starts") > 0
    )


def count_in_forward_window(
    events: DataFrame, key: str, time_col: str, window_minutes: int
) -> DataFrame:
    """Count events per key at each event time (``events``) and in the window starting there (``ahead``).

    The window includes its start, excludes its end, and lasts ``window_minutes`` (at most 60). Events early
    in an hour are replicated to the previous hour's partition, so each hour can be counted independently.
    """
    if not 0 < window_minutes <= 60:
        raise ValueError(f"the span must be 1 to 60 minutes, not {window_minutes}")
    window_micros = window_minutes * _MICROS_PER_MINUTE
    event_counts = events.groupBy(key, time_col).agg(F.count("*").alias("events"))
    event_micros = F.col("clock")
    hour_offset = F.pmod("clock", _MICROS_PER_HOUR)
    event_hour = event_micros - hour_offset
    buckets = F.when(
        hour_offset < window_micros, F.array(event_hour, event_hour - _MICROS_PER_HOUR)
    ).otherwise(F.array(event_hour))
    bucketed = event_counts.withColumn(
        "clock", micros_between(midnight_literal(date.min), time_col)
    ).withColumn("hour", F.explode(buckets))

    # Subtract two cumulative sums: Spark recomputes a sliding frame per row but updates a growing frame incrementally.
    hour_window = Window.partitionBy("hour", key).orderBy("clock")
    count_before_end, count_before_start = (
        zero_if_null(
            F.sum("events").over(
                hour_window.rangeBetween(Window.unboundedPreceding, offset - 1)
            )
        )
        for offset in (window_micros, 0)
    )
    window_counts = bucketed.withColumn("ahead", count_before_end - count_before_start)
    return window_counts.where(F.col("hour") == event_hour).select(
        key, time_col, "events", "ahead"
    )
