"""Datasets for the four dashboards, built from the trip fact table and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.times import is_weekend
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.ranking import top_k
from tapmart.operators.reshape import union_all
from tapmart.plans.gold import (
    CARD_STAR,
    CORRIDOR_COLUMNS,
    STAR_COLUMNS,
    load_fares,
    publish_models,
    trip_fact,
)
from tapmart.plans.silver import load_silver, unpivot_taps
from tapmart.schemas import TAP_ROLES, UNKNOWN_ID
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

APRIL = 4


def aggregate_revenue(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``trips`` and ``revenue`` by ``keys``, including groups with null keys."""
    return fact.groupBy(*keys).agg(
        F.count("*").alias("trips"), F.sum("payment_amount").alias("revenue")
    )


def compute_daily_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by date. Dates without trips are omitted."""
    return aggregate_revenue(filter_not_null(fact, "date_key"), "date_key")


def compute_revenue_by_day_type(fact: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and day counts for weekends and weekdays. Null dates get a separate row."""
    return (
        aggregate_revenue(fact, "date_key")
        .groupBy(is_weekend("date_key").alias("is_weekend"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            F.count("date_key").alias("days"),
        )
    )


def get_top_corridors(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` known corridors by trip count."""
    counts = (
        fact.where(F.col("corridor_id") != UNKNOWN_ID)
        .groupBy("corridor_id")
        .agg(F.count("*").alias("trips"))
    )
    return top_k(counts, "trips", "corridor_id", k)


def get_top_stations(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` known stations by combined tap-in and tap-out count."""
    return top_k(count_station_taps(fact), "taps", "station_id", k)


def count_station_taps(fact: DataFrame, *keys: str) -> DataFrame:
    """Count ``tap_ins``, ``tap_outs`` and total ``taps`` by known station and ``keys``."""
    return _count_taps(unpivot_taps(fact, "id", keep=keys), *keys)


def build_dashboard_data(
    fact: DataFrame, dim_date: DataFrame, routed: DataFrame | None = None
) -> DataFrame:
    """Build all four dashboards from a stored star schema, in long format (``dashboard``, ``item``, ``amount``).

    If ``fact`` has no corridor column, pass the same trips with their corridors as ``routed``.
    """
    daily = compute_daily_revenue(fact).join(dim_date, "date_key")
    day_type = F.when(F.col("is_weekend"), "weekend").otherwise("weekday")
    dashboards = {
        "daily_revenue_april": daily.where(F.col("month") == APRIL).select(
            F.col("date_key").cast("string"), "revenue"
        ),
        "income_weekend_weekday": daily.groupBy(day_type).sum("revenue"),
        "busiest_corridors": get_top_corridors(routed or fact).select(
            "corridor_id", "trips"
        ),
        "busiest_stops": get_top_stations(fact).select("station_id", "taps"),
    }
    return union_all(
        df.select(F.lit(name), "*").toDF("dashboard", "item", "amount")
        for name, df in dashboards.items()
    )


def daily_revenue_april(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue for April."""
    return compute_daily_revenue(load_fares(spark, data_dir, APRIL))


def income_weekend_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total weekend and weekday revenue."""
    return compute_revenue_by_day_type(load_fares(spark, data_dir))


def busiest_corridors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the top corridors by trip count, to show which need more buses. Names match the dimension table."""
    silver = load_silver(spark, data_dir, "transaction", CORRIDOR_COLUMNS)
    name_variants = silver.where(F.col("corridor_id") != UNKNOWN_ID).groupBy(
        *CORRIDOR_COLUMNS
    )
    corridors = _aggregate_totals_with_name(
        name_variants.agg(F.count("*").alias("trips")), *CORRIDOR_COLUMNS
    )
    return top_k(corridors, "trips", "corridor_id", k)


def busiest_stops(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the top stops by tap count, to identify crowding. Names match the dimension table."""
    silver = load_silver(
        spark,
        data_dir,
        "transaction",
        ("tap_in_id", "tap_in_name", "tap_out_id", "tap_out_name"),
    )
    tap_counts = _count_taps(
        unpivot_taps(silver, "id", "name").withColumnRenamed("name", "station_name"),
        "station_name",
    )
    return top_k(
        _aggregate_totals_with_name(tap_counts, "station_id", "station_name"),
        "taps",
        "station_id",
        k,
    )


def card_star_dashboards(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Build the card-grain star schema and its four dashboards, which cover only each card's first trip."""
    silver = materialize(load_silver(spark, data_dir, "card", STAR_COLUMNS))
    tables = publish_models(CARD_STAR, silver, Warehouse.at(spark, target))
    return build_dashboard_data(
        tables["fct_transaction"], tables["dim_date"], routed=trip_fact(silver)
    )


def _count_taps(taps: DataFrame, *keys: str) -> DataFrame:
    role_counts = [
        F.count_if(F.col("tap_role") == role).alias(f"{role}s") for role in TAP_ROLES
    ]
    known_taps = taps.where(F.col("id") != UNKNOWN_ID)
    return known_taps.groupBy(F.col("id").alias("station_id"), *keys).agg(
        *role_counts, F.count("*").alias("taps")
    )


def _aggregate_totals_with_name(counts: DataFrame, key: str, name: str) -> DataFrame:
    """Sum the counts per ``key`` and take the maximum ``name``, which avoids building the dimension table."""
    totals = [
        F.sum(column).alias(column)
        for column in counts.columns
        if column not in (key, name)
    ]
    return counts.groupBy(key).agg(F.max(name).alias(name), *totals)
