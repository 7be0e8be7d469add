"""Revenue trends and a revenue cube by month, corridor and bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.analytics.dashboards import compute_daily_revenue, aggregate_revenue
from tapmart.functions.columns import sum_if
from tapmart.functions.times import month_start
from tapmart.plans.gold import load_fares
from tapmart.plans.silver import load_silver

# Maps each cube dimension to the flag column that marks its subtotal rows.
_CUBE_GROUPING_FLAGS = {
    "month_start": "all_months",
    "corridor_id": "all_corridors",
    "card_bank_name": "all_banks",
}


def compute_revenue_trend(daily: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with rolling and month-to-date metrics, for months that have trips.

    Each daily row is exploded to at most 38 dates whose metrics it can affect, which avoids a global sort.
    """
    daily_revenue = daily.withColumnRenamed("date_key", "earned_on")
    date_range = F.sequence(
        month_start("earned_on"),
        F.greatest(F.last_day("earned_on"), F.date_add("earned_on", 7)),
    )
    lag_days = F.datediff("date_key", "earned_on")
    is_same_month = month_start("earned_on") == month_start("date_key")
    return (
        daily_revenue.withColumn("date_key", F.explode(date_range))
        .groupBy("date_key")
        .agg(
            sum_if(lag_days == 0, "trips").alias("trips"),
            sum_if(lag_days == 0, "revenue").alias("revenue"),
            (sum_if(lag_days.between(0, 6), "revenue") / 7).alias("mean_7_days"),
            (sum_if(lag_days == 0, "revenue") - sum_if(lag_days == 7, "revenue")).alias(
                "week_change"
            ),
            sum_if(is_same_month & (lag_days >= 0), "revenue").alias("month_to_date"),
            F.bool_or(is_same_month).alias("month_has_trips"),
        )
        .where("month_has_trips")
        .drop("month_has_trips")
    )


def cube(silver: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and exact distinct cards by month, corridor and bank, with all subtotals.

    Trips are pre-aggregated per card so that only those totals are expanded into the eight grouping sets.
    """
    per_card = aggregate_revenue(
        silver.withColumn("month_start", month_start("tap_in_timestamp")),
        *_CUBE_GROUPING_FLAGS,
        "card_id",
    )
    cells = per_card.cube(*_CUBE_GROUPING_FLAGS).agg(
        *[
            (F.grouping(dimension) == 1).alias(flag)
            for dimension, flag in _CUBE_GROUPING_FLAGS.items()
        ],
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("card_id").alias("cards"),
    )
    return cells.select(
        *_CUBE_GROUPING_FLAGS.values(),
        *_CUBE_GROUPING_FLAGS,
        "trips",
        "revenue",
        "cards",
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with a 7-day moving average, week-over-week change and month-to-date total."""
    return compute_revenue_trend(compute_daily_revenue(load_fares(spark, data_dir)))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue for every combination of the dashboards' month, corridor and bank filters."""
    columns = (
        "card_id",
        "card_bank_name",
        "corridor_id",
        "tap_in_timestamp",
        "payment_amount",
    )
    return cube(load_silver(spark, data_dir, "transaction", columns))
