"""Simulate the revenue impact and rider benefit of daily and weekly per-card fare caps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.analytics.shared_cards import flag_shared_cards
from tapmart.functions.times import date_of, month_start, week_start
from tapmart.operators.dedup import filter_not_null
from tapmart.plans.silver import load_silver
from tapmart.sources.scratch import materialize

DAILY_CAP, WEEKLY_CAP = 10_000, 40_000

_COLUMNS = (
    "transaction_id",
    "card_id",
    "corridor_id",
    "tap_in_timestamp",
    "payment_amount",
)


def apply_fare_caps(silver: DataFrame, daily_cap: int, weekly_cap: int) -> DataFrame:
    """Return trips that have a tap-in time, with a non-negative ``fare`` and capped ``charge``. Weeks start on Monday.

    Shared cards pay in full and bypass the windows, limiting each window partition to one rider's trips in a week.
    """
    trips = materialize(filter_not_null(silver, "tap_in_timestamp").select(*_COLUMNS))
    fare = F.greatest("payment_amount", F.lit(0)).cast("long")
    priced = flag_shared_cards(trips, trips).withColumns(
        {"fare": fare, "week": week_start("tap_in_timestamp")}
    )
    # Nothing is charged once the weekly cap is reached, so the daily cap can be applied first, independently.
    day_capped = _apply_cap("fare", daily_cap, date_of("tap_in_timestamp"))
    week_capped = _apply_cap("charge", weekly_cap)
    personal_trips = (
        priced.where("NOT is_shared")
        .withColumn("charge", day_capped)
        .withColumn("charge", week_capped)
    )
    return personal_trips.unionByName(
        priced.where("is_shared").withColumn("charge", F.col("fare"))
    )


def summarize_cap_effects(charges: DataFrame) -> DataFrame:
    """Aggregate uncapped and capped revenue, and discounted trip and card counts, by month and corridor."""
    is_discounted = F.col("charge") < F.col("fare")
    return charges.groupBy(
        month_start("tap_in_timestamp").alias("month_start"), "corridor_id"
    ).agg(
        F.count("*").alias("trips"),
        F.sum("fare").alias("fare_revenue"),
        F.sum("charge").alias("capped_revenue"),
        F.count_if(is_discounted).alias("reduced_trips"),
        F.count_distinct(F.when(is_discounted, F.col("card_id"))).alias(
            "gaining_cards"
        ),
    )


def _apply_cap(amount_col: str, cap: int, *extra_keys: Column) -> Column:
    """Limit ``amount_col`` so its running total per card, week and ``extra_keys`` does not exceed ``cap``."""
    window = Window.partitionBy("card_id", "week", *extra_keys).orderBy(
        "tap_in_timestamp", "transaction_id"
    )
    prior_total = F.sum(amount_col).over(window) - F.col(amount_col)
    return F.least(amount_col, F.greatest(cap - prior_total, F.lit(0)))


def fare_cap_simulation(
    spark: SparkSession,
    data_dir: str,
    daily_cap: int = DAILY_CAP,
    weekly_cap: int = WEEKLY_CAP,
) -> DataFrame:
    """Reprice trips under daily and weekly caps and report the revenue impact per corridor."""
    return summarize_cap_effects(
        apply_fare_caps(
            load_silver(spark, data_dir, "transaction", _COLUMNS), daily_cap, weekly_cap
        )
    )
