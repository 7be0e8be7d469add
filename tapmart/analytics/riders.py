"""Rider demographics, activity and retention.

Trips are pre-aggregated per card and day, week or year before applying window functions. This bounds
each window partition by the date range and avoids skew from the house card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.functions.columns import most_frequent
from tapmart.functions.times import is_weekend, week_start
from tapmart.operators.dedup import filter_not_null
from tapmart.plans.gold import with_date_key
from tapmart.plans.silver import load_records, load_trips
from tapmart.schemas import UNKNOWN_ID

MAX_AGE = 109


def compute_gender_shares(trips: DataFrame) -> DataFrame:
    """Compute trip counts by gender and the share of women per corridor and hour of day."""
    is_female = F.col("customer_gender") == "F"
    is_male = F.col("customer_gender") == "M"
    women_trips = F.count_if(is_female)
    men_trips = F.count_if(is_male)
    return (
        filter_not_null(trips, "tap_in_timestamp")
        .fillna({"corridor_id": UNKNOWN_ID})
        .groupBy("corridor_id", F.hour("tap_in_timestamp").alias("hour_of_day"))
        .agg(
            women_trips.alias("women_trips"),
            men_trips.alias("men_trips"),
            (F.count("*") - women_trips - men_trips).alias("unknown_trips"),
            F.count_distinct(F.when(is_female, F.col("card_id"))).alias("women_cards"),
            F.try_divide(women_trips, women_trips + men_trips).alias("women_share"),
        )
    )


def aggregate_by_age_band(trips: DataFrame) -> DataFrame:
    """Aggregate trips, cards and revenue by ten-year age band and day type, using each card's maximum birth year."""
    dated_trips = trips.withColumns(
        {
            "year": F.year("tap_in_timestamp"),
            "is_weekend": is_weekend("tap_in_timestamp"),
        }
    )
    usage = dated_trips.groupBy("card_id", "year", "is_weekend").agg(
        F.count("*").alias("trips"),
        F.sum("payment_amount").alias("revenue"),
        F.max("customer_birthdate").alias("born"),
    )
    with_age = usage.withColumn(
        "age",
        F.col("year").cast("long") - F.max("born").over(Window.partitionBy("card_id")),
    )
    age_band = F.when(
        F.col("age").between(0, MAX_AGE), F.floor(F.col("age") / 10) * 10
    ).cast("int")
    return (
        filter_not_null(with_age, "year")
        .groupBy(age_band.alias("age_band"), "is_weekend")
        .agg(
            F.sum("trips").alias("trips"),
            F.count_distinct("card_id").alias("cards"),
            F.sum("revenue").alias("revenue"),
        )
    )


def summarize_card_activity(records: DataFrame) -> DataFrame:
    """Summarize each card's boardings, active days, longest daily streak and most frequent first stop of the day."""
    columns = ("card_id", "tap_in_timestamp", "tap_in_id")
    boardings = with_date_key(
        filter_not_null(records, "card_id", "tap_in_timestamp")
        .select(*columns)
        .distinct()
    )
    known_stop_tap = F.when(
        F.col("tap_in_id") != UNKNOWN_ID, F.struct("tap_in_timestamp", "tap_in_id")
    )
    daily_activity = boardings.groupBy("card_id", "date_key").agg(
        F.count("*").alias("boardings"),
        F.min(known_stop_tap)["tap_in_id"].alias("first_stop"),
    )
    card_window = Window.partitionBy("card_id").orderBy("date_key")
    is_consecutive_day = F.datediff(
        "date_key", F.lag("date_key").over(card_window)
    ).eqNullSafe(1)
    return (
        daily_activity.withColumn(
            "streak_start", F.when(~is_consecutive_day, F.col("date_key"))
        )
        .withColumn(
            "streak",
            F.datediff("date_key", F.max("streak_start").over(card_window)) + 1,
        )
        .withColumn(
            "days_first",
            F.count("first_stop").over(Window.partitionBy("card_id", "first_stop")),
        )
        .groupBy("card_id")
        .agg(
            F.sum("boardings").alias("boardings"),
            F.count("*").alias("active_days"),
            F.min("date_key").alias("first_date"),
            F.max("date_key").alias("last_date"),
            F.max("streak").cast("long").alias("longest_streak"),
            most_frequent("first_stop", "days_first").alias("home_stop_id"),
            F.max("days_first").alias("home_days"),
        )
    )


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping cards into cohorts by their first active week."""
    taps = filter_not_null(records, "card_id", "tap_in_timestamp")
    active_weeks = taps.select(
        "card_id", week_start("tap_in_timestamp").alias("week")
    ).distinct()
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("card_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_cards"))
    )
    # Every card is active in its first week, so the maximum active count equals the cohort size.
    with_size = cohorts.withColumn(
        "cohort_cards", F.max("active_cards").over(Window.partitionBy("cohort_week"))
    )
    return with_size.withColumn(
        "retention", F.col("active_cards") / F.col("cohort_cards")
    )


def women_share_by_corridor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report women's share of trips per corridor and hour to plan women-only buses."""
    return compute_gender_shares(
        load_trips(
            spark,
            data_dir,
            ("card_id", "customer_gender", "corridor_id", "tap_in_timestamp"),
        )
    )


def ridership_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, riders and revenue by age band for weekdays and weekends."""
    return aggregate_by_age_band(load_trips(spark, data_dir))


def card_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage frequency, recency and home stop for each card."""
    return summarize_card_activity(load_records(spark, data_dir))


def card_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card retention by weekly cohort."""
    return compute_cohort_retention(load_records(spark, data_dir))
