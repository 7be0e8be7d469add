"""Trip ingestion latency, which determines when daily metrics are safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.times import date_of, minutes_interval
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.sizing import broadcast_if_small
from tapmart.plans.silver import load_records
from tapmart.sources.scratch import materialize

_DEADLINE_MINUTES = {
    "within_15_minutes": 15,
    "within_1_hour": 60,
    "within_24_hours": 24 * 60,
}


def compute_delivery_lags(feed_df: DataFrame, exported_df: DataFrame) -> DataFrame:
    """Report new trips per tap-in date: the total, the count received by each deadline and the latest arrival.

    A trip already in ``exported_df``, or previously delivered by the feed with a different tap-in time,
    is counted separately as a correction rather than a late arrival.
    """
    key = "transaction_id"
    boarding_key = ("transaction_id", "tap_in_timestamp")
    arrivals_df = materialize(
        filter_not_null(feed_df, *boarding_key)
        .groupBy(*boarding_key)
        .agg(F.min("received_at").alias("known_at"))
    )
    arrival = F.struct("known_at", "tap_in_timestamp")
    existing_keys_df = (
        exported_df.join(broadcast_if_small(arrivals_df.select(key)), key, "left_semi")
        .select(key)
        .distinct()
    )
    first_arrivals_df = (
        arrivals_df.groupBy(key)
        .agg(F.min(arrival).alias("first"))
        .join(existing_keys_df, key, "left_anti")
    )
    is_new = arrival.eqNullSafe(F.col("first"))
    on_time_counts = [
        F.count_if(
            is_new
            & (
                F.col("known_at")
                <= F.col("tap_in_timestamp") + minutes_interval(deadline)
            )
        ).alias(name)
        for name, deadline in _DEADLINE_MINUTES.items()
    ]
    return (
        arrivals_df.join(materialize(first_arrivals_df), key, "left")
        .groupBy(date_of("tap_in_timestamp").alias("date_key"))
        .agg(
            F.count_if(is_new).alias("new_trips"),
            *on_time_counts,
            F.max(F.when(is_new, F.col("known_at"))).alias("complete_at"),
            F.count_if(~is_new).alias("corrected_trips"),
            F.max(F.when(~is_new, F.col("known_at"))).alias("corrected_at"),
        )
    )


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's daily delivery latency for new trips and the number of corrections to existing trips."""
    return compute_delivery_lags(
        load_records(spark, data_dir, "trip_feed"), load_records(spark, data_dir)
    )
