"""Anomaly scoring of card usage, to prioritize cards for inspection.

Faulty readers cause occasional misuse signals on every card, so each card's signal counts are compared with
those expected of an average card with the same number of trips. The ratio is smoothed, so isolated anomalies
contribute little and persistent patterns dominate. The score is a lead for an inspector, not proof of misuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.analytics.journeys import order_trips_by_card
from tapmart.analytics.ride_times import MAX_SPEED_KMH
from tapmart.analytics.shared_cards import flag_shared_cards
from tapmart.functions.columns import all_of, sum_if
from tapmart.functions.geo import haversine_distance_m, has_gps_fix
from tapmart.functions.times import seconds_between
from tapmart.operators.dedup import distinct_join_keys
from tapmart.operators.ordered import previous
from tapmart.plans.silver import load_records, load_trips
from tapmart.sources.scratch import materialize

# Trip-level misuse signals, and the evidence added per doubling over the expected count.
SIGNAL_WEIGHTS = {
    "impossible_moves": 1.5,
    "overlapping_trips": 1.0,
    "missing_tap_outs": 1.0,
    "odd_fares": 1.0,
    "foreign_bank_trips": 0.5,
}
UNREGISTERED_WEIGHT = 1.0
_CARD_SHARING_SIGNALS = ("impossible_moves", "overlapping_trips")

# A fare is common on a corridor if at least this share of its trips pay it.
_MIN_COMMON_FARE_SHARE = 0.05
# Position error allowed before a move is flagged as impossible.
_POSITION_TOLERANCE_M = 500
# Pseudocount added to both the observed and expected counts before taking their ratio.
_SMOOTHING_COUNT = 2
# Total evidence that yields a score of 0.5.
_HALF_SCORE_EVIDENCE = 3.0


def compute_misuse_signals(trips_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Return ``trips``, signal counts, ``is_registered`` and ``is_shared`` for each card with a timestamped trip."""
    position = ("tap_in_latitude", "tap_in_longitude")
    prev_position = ("last.tap_in_latitude", "last.tap_in_longitude")
    no_tap_out = all_of(
        F.isnull(f"tap_out_{suffix}") for suffix in ("timestamp", "id", "name")
    )
    columns = [
        "card_bank_name",
        "corridor_id",
        "payment_amount",
        "tap_out_timestamp",
        "is_open",
        *position,
    ]
    ordered_trips = order_trips_by_card(
        trips_df.withColumn("is_open", no_tap_out), columns
    )
    lagged_df = ordered_trips.with_measures(
        last=previous(F.struct("tap_in_timestamp", "tap_out_timestamp", *position))
    ).rows()
    enriched_df = lagged_df.join(
        materialize(_find_common_fares(ordered_trips.rows())),
        ["corridor_id", "payment_amount"],
        "left",
    )

    max_distance_m = (
        _POSITION_TOLERANCE_M
        + seconds_between("last.tap_in_timestamp", "tap_in_timestamp")
        * MAX_SPEED_KMH
        / 3.6
    )
    distance_m = F.when(
        has_gps_fix(position) & has_gps_fix(prev_position),
        haversine_distance_m(prev_position, position),
    )
    signals = {
        "impossible_moves": distance_m > max_distance_m,
        "overlapping_trips": F.col("tap_in_timestamp")
        < F.col("last.tap_out_timestamp"),
        "missing_tap_outs": F.col("is_open"),
        "odd_fares": (F.col("payment_amount") < 0)
        | (F.isnotnull("corridor_id") & F.isnull("is_usual")),
    }
    by_bank_df = enriched_df.groupBy("card_id", "card_bank_name").agg(
        F.count("*").alias("trips"),
        *[F.count_if(condition).alias(name) for name, condition in signals.items()],
    )
    issuers_df = distinct_join_keys(
        register_df, "card_id", "card_bank_name"
    ).withColumn("is_issuer", F.lit(True))
    cards_df = (
        by_bank_df.join(issuers_df, ["card_id", "card_bank_name"], "left")
        .groupBy("card_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("trips", *signals)],
            sum_if(
                F.isnotnull("card_bank_name") & F.isnull("is_issuer"), "trips"
            ).alias("foreign_bank_trips"),
        )
    )
    registered_df = distinct_join_keys(register_df, "card_id").withColumn(
        "is_registered", F.lit(True)
    )
    cards_df = cards_df.join(registered_df, "card_id", "left").fillna(
        {"is_registered": False}
    )
    cards_df = flag_shared_cards(cards_df, ordered_trips.rows())
    return cards_df.withColumn(
        "foreign_bank_trips", F.expr("if(is_registered, foreign_bank_trips, 0)")
    )


def score_misuse(trips_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Extend ``compute_misuse_signals`` with a ``misuse_score`` in [0, 1) and its top signal, if any, as ``main_sign``.

    Impossible moves and overlapping trips are expected on cards shared by many riders, so they are ignored for those.
    """
    cards_df = materialize(compute_misuse_signals(trips_df, register_df))
    # Weight cards equally so that an intentionally shared card does not dominate the baseline.
    baseline_rates = cards_df.agg(
        *[
            F.avg(F.col(signal) / F.col("trips")).alias(signal)
            for signal in SIGNAL_WEIGHTS
        ]
    ).first()
    evidence = {
        signal: weight * _log2_excess_ratio(signal, baseline_rates[signal])
        for signal, weight in SIGNAL_WEIGHTS.items()
    }
    evidence |= {
        signal: F.when(F.col("is_shared"), 0.0).otherwise(evidence[signal])
        for signal in _CARD_SHARING_SIGNALS
    }
    evidence["unregistered"] = F.when(F.col("is_registered"), 0.0).otherwise(
        UNREGISTERED_WEIGHT
    )

    total_evidence = sum(evidence.values())
    contributions = [
        F.struct(weight.alias("weight"), F.lit(signal).alias("sign"))
        for signal, weight in evidence.items()
    ]
    return cards_df.select(
        "*",
        F.round(total_evidence / (total_evidence + _HALF_SCORE_EVIDENCE), 6).alias(
            "misuse_score"
        ),
        F.when(total_evidence > 0, F.greatest(*contributions)["sign"]).alias(
            "main_sign"
        ),
    )


def _find_common_fares(trips_df: DataFrame) -> DataFrame:
    fare_counts_df = trips_df.groupBy("corridor_id", "payment_amount").count()
    totals_df = fare_counts_df.groupBy("corridor_id").agg(F.sum("count").alias("total"))
    common_df = fare_counts_df.join(totals_df, "corridor_id").where(
        F.col("count") >= _MIN_COMMON_FARE_SHARE * F.col("total")
    )
    return common_df.select(
        "corridor_id", "payment_amount", F.lit(True).alias("is_usual")
    )


def _log2_excess_ratio(signal: str, baseline_rate: float | None) -> Column:
    """Return log2 of the smoothed observed-to-expected ratio for ``signal``, floored at 0."""
    expected = F.col("trips") * (baseline_rate or 0.0)
    return F.greatest(
        F.log2((F.col(signal) + _SMOOTHING_COUNT) / (expected + _SMOOTHING_COUNT)),
        F.lit(0.0),
    )


def card_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards for impossible moves, overlapping trips, unusual fares and frequently missing tap-outs."""
    return score_misuse(
        load_trips(spark, data_dir), load_records(spark, data_dir, "card_register")
    )
