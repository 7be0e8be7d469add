"""K-anonymous ridership data for public release, at the finest grain that meets a minimum card count per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import zero_if_null
from tapmart.functions.times import date_of, month_start
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.reshape import union_all
from tapmart.operators.sizing import broadcast_if_small
from tapmart.plans.silver import load_silver
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

MIN_CARDS = 5
# Grouping keys for each generalization level, from finest to coarsest.
GENERALIZATION_LEVELS = (
    (
        "month_start",
        "date_key",
        "hour_of_day",
        "corridor_id",
        "tap_in_id",
        "tap_out_id",
    ),
    ("month_start", "hour_of_day", "corridor_id", "tap_in_id", "tap_out_id"),
    ("month_start", "corridor_id", "tap_in_id", "tap_out_id"),
    ("month_start", "corridor_id"),
)

_COLUMNS = (
    "card_id",
    "corridor_id",
    "tap_in_id",
    "tap_out_id",
    "tap_in_timestamp",
    "payment_amount",
)


def build_anonymized_groups(silver: DataFrame, min_cards: int = MIN_CARDS) -> DataFrame:
    """Aggregate each trip with a tap-in time into the finest group of at least ``min_cards`` cards, if any.

    Each level groups only trips not released at a finer level, so small groups cannot be recovered by differencing.
    ``silver`` should be materialized.
    """
    ts_col = "tap_in_timestamp"
    time_cols = {
        "month_start": month_start(ts_col),
        "date_key": date_of(ts_col),
        "hour_of_day": F.hour(ts_col),
    }
    remaining = filter_not_null(silver, ts_col).withColumns(time_cols)
    released = []
    for level, keys in enumerate(GENERALIZATION_LEVELS, start=1):
        groups = remaining.groupBy(F.lit(level).alias("detail_level"), *keys).agg(
            F.count("*").alias("trips"),
            F.count_distinct("card_id").alias("cards"),
            F.sum("payment_amount").alias("revenue"),
        )
        released.append(materialize(groups.where(F.col("cards") >= min_cards)))
        if level < len(GENERALIZATION_LEVELS):
            released_keys = broadcast_if_small(released[-1].select(*keys))
            remaining = materialize(
                remaining.join(released_keys, list(keys), "left_anti")
            )
    return union_all(released)


def summarize_release(silver: DataFrame, release: DataFrame) -> DataFrame:
    """Return a single row of totals: ``trips``, ``released_trips`` and ``withheld_trips``."""
    counts = union_all(
        [
            silver.selectExpr("1L AS trips"),
            release.selectExpr("trips AS released_trips"),
        ]
    )
    totals = counts.agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in counts.columns]
    )
    return totals.withColumn("withheld_trips", F.col("trips") - F.col("released_trips"))


def ridership_public_release(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Publish ridership in groups of at least five cards, along with a summary of withheld trips."""
    warehouse = Warehouse.at(spark, target)
    silver = materialize(load_silver(spark, data_dir, "transaction", _COLUMNS))
    release = warehouse.publish("ridership_release", build_anonymized_groups(silver))
    warehouse.publish("ridership_release_account", summarize_release(silver, release))
    return release
