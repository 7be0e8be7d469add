"""Boarding demand by time and location. These reports read bronze records and deduplicate boardings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.functions.columns import all_of, most_frequent, sum_if
from tapmart.functions.times import is_weekend, week_start
from tapmart.operators.dedup import distinct_non_null, filter_not_null
from tapmart.operators.ranking import top_k_per_group
from tapmart.plans.gold import with_date_key
from tapmart.plans.silver import load_records
from tapmart.schemas import UNKNOWN_ID
from tapmart.sources.scratch import materialize

_BOARDING_COLUMNS = ("transaction_id", "corridor_id", "tap_in_timestamp")


def count_daily_boardings(records: DataFrame) -> DataFrame:
    """Count ``boardings`` per corridor and date. Dates without boardings are omitted."""
    boardings = with_date_key(distinct_non_null(records, *_BOARDING_COLUMNS))
    return boardings.groupBy("corridor_id", "date_key").agg(
        F.count("*").alias("boardings")
    )


def find_peak_hours(records: DataFrame) -> DataFrame:
    """Find the hour of day with the most boardings for each corridor, direction and day type."""
    boardings = with_date_key(
        distinct_non_null(records, *_BOARDING_COLUMNS, "direction")
    )
    hourly = boardings.groupBy(
        "corridor_id", "direction", "date_key", F.hour("tap_in_timestamp").alias("hour")
    ).count()
    group_keys = ("corridor_id", "direction", "is_weekend")
    peak = F.col("peak_boardings")
    return (
        hourly.withColumn("is_weekend", is_weekend("date_key"))
        .withColumn(
            "on_all_dates", F.sum("count").over(Window.partitionBy(*group_keys, "hour"))
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("boardings"),
            F.count_distinct("date_key").alias("service_days"),
            most_frequent("hour", "on_all_dates").alias("peak_hour"),
            F.max("on_all_dates").alias("peak_boardings"),
        )
        .withColumns(
            {
                "peak_share": peak / F.col("boardings"),
                "peak_per_day": peak / F.col("service_days"),
            }
        )
    )


def get_top_boarding_stops(records: DataFrame, k: int = 3) -> DataFrame:
    """Return each corridor's top ``k`` known stops by boardings, with their share of its known-stop total."""
    boardings = distinct_non_null(records, "transaction_id", "corridor_id", "tap_in_id")
    stop_counts = (
        boardings.where(F.col("tap_in_id") != UNKNOWN_ID)
        .groupBy("corridor_id", F.col("tap_in_id").alias("station_id"))
        .agg(F.count("*").alias("boardings"))
    )
    totals = stop_counts.groupBy("corridor_id").agg(F.sum("boardings").alias("total"))
    ranked = top_k_per_group(
        stop_counts, ["corridor_id"], "boardings", "station_id", k
    ).join(totals, "corridor_id")
    return ranked.selectExpr(
        "corridor_id",
        "rank_no",
        "station_id",
        "boardings",
        "boardings / total AS share",
    )


def detect_anomalies(daily: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Find dates when a corridor's boardings deviate from the same weekday in the previous four weeks.

    The baseline is the median of those four counts, and an anomaly differs from it by more than ``z_threshold``
    Poisson standard deviations. ``daily`` is read twice, so it should be materialized.
    """
    week_offset = F.explode(F.sequence(F.lit(0), F.lit(4)))
    lagged = F.when(F.col("weeks_later") > 0, F.col("boardings"))
    with_baseline = (
        daily.withColumn("weeks_later", week_offset)
        .groupBy(
            "corridor_id",
            F.date_add("date_key", 7 * F.col("weeks_later")).alias("date_key"),
        )
        .agg(
            sum_if(F.col("weeks_later") == 0, "boardings").alias("boardings"),
            F.when(
                F.count(lagged) == 4,
                (F.sum(lagged) - F.min(lagged) - F.max(lagged)) / 2,
            ).alias("expected"),
        )
    )
    residual = F.col("boardings") - F.col("expected")
    return (
        with_baseline.where(
            F.col("date_key") <= daily.select(F.max("date_key")).scalar()
        )
        .where(residual * residual > z_threshold**2 * F.col("expected"))
        .withColumn("anomaly", F.when(residual > 0, "surge").otherwise("drop"))
    )


def compute_missing_tap_out_rates(records: DataFrame) -> DataFrame:
    """Compute the weekly share of trips with no tap-out in any record, per corridor and network-wide."""
    no_tap_out = all_of(
        F.col(f"tap_out_{suffix}").isNull() for suffix in ("timestamp", "id", "name")
    )
    trips = (
        filter_not_null(records, *_BOARDING_COLUMNS)
        .groupBy(*_BOARDING_COLUMNS)
        .agg(F.bool_and(no_tap_out).alias("is_open"))
    )
    weekly = trips.groupBy(
        "corridor_id", week_start("tap_in_timestamp").alias("week_start")
    ).agg(F.count("*").alias("trips"), F.count_if("is_open").alias("open_trips"))
    network_rates = weekly.groupBy("week_start").agg(
        (F.sum("open_trips") / F.sum("trips")).alias("network_rate")
    )
    joined = weekly.join(network_rates, "week_start")
    return joined.selectExpr(
        *weekly.columns, "open_trips / trips AS open_rate", "network_rate"
    )


def corridor_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each corridor's weekday and weekend peak hour by direction, for planning bus frequency."""
    return find_peak_hours(load_records(spark, data_dir))


def top_stops_per_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each corridor's three busiest boarding stops."""
    return get_top_boarding_stops(load_records(spark, data_dir))


def ridership_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days with an unusual surge or drop in a corridor's boardings."""
    return detect_anomalies(
        materialize(count_daily_boardings(load_records(spark, data_dir)))
    )


def missing_tap_out_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing tap-out rates by corridor and week, to find faulty card readers."""
    return compute_missing_tap_out_rates(load_records(spark, data_dir))
