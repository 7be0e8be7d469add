"""Approximate distinct card counts per corridor, using sketches that can be stored and merged.

Sketch size is bounded, so data volume after the first aggregation does not grow with the number of riders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.operators.dedup import filter_not_null
from tapmart.plans.gold import with_date_key
from tapmart.plans.silver import load_records
from tapmart.session import get_shuffle_partitions
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

# Sketches of 2 ** 14 entries have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_ROLLING_WINDOW_DAYS = {"cards_1_day": 1, "cards_7_days": 7, "cards_28_days": 28}
_TILES_PER_SIDE = 16


def build_daily_card_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of card ids (``cards``) for each corridor and date."""
    taps = with_date_key(
        filter_not_null(records, "card_id", "corridor_id", "tap_in_timestamp")
    )
    return taps.groupBy("corridor_id", "date_key").agg(
        F.hll_sketch_agg("card_id", _HLL_LG_CONFIG_K).alias("cards")
    )


def estimate_rolling_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per corridor over the 1, 7 and 28 days ending on each date in ``sketches``."""
    window = Window.partitionBy("corridor_id").orderBy(F.unix_date("date_key"))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("cards").over(window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in _ROLLING_WINDOW_DAYS.items()
    ]
    return sketches.select("corridor_id", "date_key", *estimates)


def estimate_card_overlap(records: DataFrame) -> DataFrame:
    """Estimate card union and intersection sizes for each corridor pair, using one theta sketch per corridor.

    The corridor-by-corridor matrix is partitioned into tiles that are computed in parallel. Only the
    sketches are joined, never individual cards or trips.
    """
    taps = filter_not_null(records, "card_id", "corridor_id")
    sketches = materialize(
        taps.groupBy("corridor_id").agg(
            F.theta_sketch_agg("card_id", _HLL_LG_CONFIG_K).alias("cards")
        )
    )
    bucket = F.pmod(F.hash("corridor_id"), F.lit(_TILES_PER_SIDE))
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(_TILES_PER_SIDE - 1)))
    sketch_cols = ["corridor_id", "cards", F.theta_sketch_estimate("cards")]
    tile_keys = ["band_a", "band_b"]
    left = sketches.select(*sketch_cols, bucket, all_buckets).toDF(
        "corridor_a", "a", "a_cards", *tile_keys
    )
    right = sketches.select(*sketch_cols, all_buckets, bucket).toDF(
        "corridor_b", "b", "b_cards", *tile_keys
    )
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), "a_cards", "b_cards"
    )
    return (
        left.repartition(get_shuffle_partitions(records.sparkSession), *tile_keys)
        .join(right, tile_keys)
        .where("corridor_a < corridor_b")
        .withColumn("shared_cards", intersection_size)
        .selectExpr(
            "corridor_a",
            "corridor_b",
            "a_cards + b_cards - shared_cards AS either_cards",
            "shared_cards",
        )
    )


def rolling_unique_cards_approx(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Publish daily sketches per corridor and use them to estimate distinct cards over 1, 7 and 28 days."""
    sketches = build_daily_card_sketches(load_records(spark, data_dir))
    return estimate_rolling_distinct_cards(
        Warehouse.at(spark, target).publish("daily_card_sketches", sketches)
    )


def corridor_shared_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the card overlap for each pair of corridors, to show which routes serve the same riders."""
    return estimate_card_overlap(load_records(spark, data_dir))
