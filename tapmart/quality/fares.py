"""Fare audits: duplicate charges, and amounts changed by the integer cast in silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.analytics.shared_cards import flag_shared_cards
from tapmart.functions.columns import most_frequent, sum_if
from tapmart.functions.times import seconds_between
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.ordered import OrderedRows, greatest_before, previous
from tapmart.plans.silver import load_records, load_trips
from tapmart.schemas import UNKNOWN_ID
from tapmart.sources.scratch import materialize

_BOARDING_KEY = ("card_id", "corridor_id", "tap_in_id")
_FARE_CATEGORIES = (
    "missing",
    "out_of_range",
    "negative",
    "fractional",
    "free",
    "whole",
)


def find_double_charges(trips_df: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find rides charged more than once, returning the earliest transaction and the ``refund`` for the rest.

    A tap is a duplicate if it is within ``max_gap_seconds`` of the card's previous tap at the same corridor and
    stop, using null-safe equality. Different riders routinely board this way on shared cards, so those taps must
    also have the same tap-out stop and timestamp. Negative fares contribute 0 to the refund.
    """
    order_by = ("tap_in_timestamp", "transaction_id")
    tap_out_columns = ("tap_out_id", "tap_out_timestamp")
    boardings_df = materialize(
        filter_not_null(trips_df, "tap_in_timestamp").select(
            *_BOARDING_KEY, *order_by, *tap_out_columns, "payment_amount"
        )
    )
    candidates_df = flag_shared_cards(boardings_df, boardings_df).where(
        "NOT is_shared OR tap_out_timestamp IS NOT NULL"
    )
    match_key = F.struct(
        *_BOARDING_KEY,
        "is_shared",
        F.when(F.col("is_shared"), F.struct(*tap_out_columns)).alias("leaving"),
    )
    is_duplicate = (
        seconds_between("tapped_before", "tap_in_timestamp") <= max_gap_seconds
    ).eqNullSafe(True)
    ordered_taps = (
        OrderedRows.of(
            candidates_df.select(
                match_key.alias("evidence"), *order_by, "payment_amount"
            ),
            ["evidence"],
            order_by,
        )
        .with_measures(tapped_before=previous("tap_in_timestamp"))
        .with_measures(kept=greatest_before(F.when(~is_duplicate, F.struct(*order_by))))
    )
    refunds_df = (
        ordered_taps.rows()
        .where(is_duplicate)
        .groupBy("evidence", "kept")
        .agg(
            (F.count("*") + 1).alias("charges"),
            F.sum(F.greatest("payment_amount", F.lit(0))).alias("refund"),
        )
    )
    return refunds_df.selectExpr(
        "evidence.card_id",
        "evidence.is_shared",
        "evidence.corridor_id",
        "evidence.tap_in_id",
        "kept.tap_in_timestamp",
        "kept.transaction_id AS kept_transaction_id",
        "charges",
        "refund",
    )


def summarize_fare_categories(records: DataFrame) -> DataFrame:
    """Count each corridor's records by raw fare category and find its most frequent valid fare."""
    fare = F.col("payment_amount")
    category = (
        F.when(fare.isNull(), "missing")
        .when(fare.try_cast("int").isNull(), "out_of_range")
        .when(fare < 0, "negative")
        .when(fare % 1 != 0, "fractional")
        .when(fare == 0, "free")
        .otherwise("whole")
    )
    fare_counts_df = (
        records.fillna({"corridor_id": UNKNOWN_ID})
        .groupBy("corridor_id", "payment_amount")
        .count()
    )
    valid_count = F.when(F.col("kind").isin("free", "whole"), F.col("count"))
    return (
        fare_counts_df.withColumn("kind", category)
        .groupBy("corridor_id")
        .agg(
            F.sum("count").alias("records"),
            *[
                sum_if(F.col("kind") == name, "count").alias(f"n_{name}")
                for name in _FARE_CATEGORIES
            ],
            most_frequent(fare.try_cast("int"), valid_count).alias("usual_fare"),
        )
    )


def double_charge_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunds for double taps, which deduplication misses because each has its own transaction id."""
    return find_double_charges(load_trips(spark, data_dir))


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fares per corridor that silver sets to zero or truncates, which its not-null check cannot detect."""
    return summarize_fare_categories(load_records(spark, data_dir))
