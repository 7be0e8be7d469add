"""Per-card trip sequence analysis: linked journeys, transfers, overlapping trips and missing tap-outs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.analytics.shared_cards import flag_shared_cards
from tapmart.functions.columns import sum_if
from tapmart.functions.times import minutes_interval, seconds_between
from tapmart.operators.dedup import distinct_join_keys, filter_not_null
from tapmart.operators.ordered import (
    OrderedRows,
    following,
    greatest_before,
    least_before,
    previous,
    sum_before,
)
from tapmart.plans.gold import with_date_key
from tapmart.plans.silver import load_trips
from tapmart.sources.catalog import read_source
from tapmart.sources.scratch import materialize

# Maximum wait between trips that still counts as a transfer.
TRANSFER_MINUTES = 30

_TRIP_ORDER = ("tap_in_timestamp", "transaction_id")


def order_trips_by_card(
    trips: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> OrderedRows:
    """Order trips that have a tap-in time, partitioned by card and any ``within`` keys, keeping ``columns``."""
    keys = ["card_id", *within]
    return OrderedRows.of(
        filter_not_null(trips, "tap_in_timestamp").select(
            *keys, *_TRIP_ORDER, *columns
        ),
        keys,
        _TRIP_ORDER,
    )


def link_journeys(
    trips: DataFrame, max_wait_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Sessionize each card's trips into one row per journey, splitting on gaps over ``max_wait_minutes``.

    Journey totals are the difference between the card's running totals after the last leg and before the
    first, which avoids a second shuffle to group the trips.
    """
    with_end_time = trips.withColumn(
        "ended_at", F.greatest("tap_in_timestamp", "tap_out_timestamp")
    )
    max_wait = minutes_interval(max_wait_minutes)
    leg_start = F.struct("tap_in_timestamp", "tap_in_id", "legs_before", "fares_before")
    boundary_legs = (
        order_trips_by_card(
            with_end_time, ["ended_at", "tap_in_id", "tap_out_id", "payment_amount"]
        )
        .with_measures(
            previous_end=previous("ended_at"),
            next_start=following("tap_in_timestamp"),
            legs_before=sum_before(F.lit(1)),
            fares_before=sum_before("payment_amount"),
        )
        .with_column(
            "is_first",
            ~(F.col("tap_in_timestamp") <= F.col("previous_end") + max_wait).eqNullSafe(
                True
            ),
        )
        .with_column(
            "is_last",
            ~(F.col("next_start") <= F.col("ended_at") + max_wait).eqNullSafe(True),
        )
        .where(F.col("is_first") | F.col("is_last"))
        .with_measures(
            last_opening=previous(leg_start),
            journeys_before=sum_before(F.col("is_last").cast("int")),
        )
        .with_column(
            "first",
            F.when(F.col("is_first"), leg_start).otherwise(F.col("last_opening")),
        )
    )
    return (
        boundary_legs.rows()
        .where("is_last")
        .selectExpr(
            "card_id",
            "journeys_before + 1 AS journey_no",
            "legs_before + 1 - first.legs_before AS legs",
            "first.tap_in_timestamp AS started_at",
            "ended_at",
            "first.tap_in_id AS origin_id",
            "tap_out_id AS destination_id",
            "fares_before + payment_amount - first.fares_before AS fare_total",
        )
    )


def link_personal_journeys(trips: DataFrame) -> DataFrame:
    """Apply ``link_journeys`` without numbering, treating each shared-card trip as a different rider's journey."""
    columns = (
        "card_id",
        *_TRIP_ORDER,
        "tap_in_id",
        "tap_out_id",
        "tap_out_timestamp",
        "payment_amount",
    )
    valid_trips = materialize(
        filter_not_null(trips, "tap_in_timestamp").select(*columns)
    )
    flagged = flag_shared_cards(valid_trips, valid_trips)
    single_leg_journeys = flagged.where("is_shared").selectExpr(
        "card_id",
        "1L AS legs",
        "tap_in_timestamp AS started_at",
        "greatest(tap_in_timestamp, tap_out_timestamp) AS ended_at",
        "tap_in_id AS origin_id",
        "tap_out_id AS destination_id",
        "payment_amount AS fare_total",
    )
    return (
        link_journeys(flagged.where("NOT is_shared"))
        .drop("journey_no")
        .unionByName(single_leg_journeys)
    )


def summarize_transfers(
    trips: DataFrame, max_wait_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Compute direct transfer counts and mean wait time for each ordered pair of corridors."""
    lag_cols = ["corridor_id", "tap_out_id", "tap_out_timestamp"]
    paired = (
        order_trips_by_card(trips, [*lag_cols, "tap_in_id"])
        .with_measures(last=previous(F.struct(*lag_cols)))
        .rows()
    )
    return (
        paired.where(F.col("last.corridor_id") != F.col("corridor_id"))
        .withColumn(
            "wait", seconds_between("last.tap_out_timestamp", "tap_in_timestamp")
        )
        .where(F.col("wait").between(0, max_wait_minutes * 60))
        .groupBy(
            F.col("last.corridor_id").alias("from_corridor_id"),
            F.col("corridor_id").alias("to_corridor_id"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("card_id").alias("cards"),
            F.count_if(F.col("last.tap_out_id") == F.col("tap_in_id")).alias(
                "same_stop_transfers"
            ),
            F.avg("wait").alias("mean_wait_seconds"),
        )
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find cards with a tap-in that precedes the tap-out of an earlier trip."""
    ordered = order_trips_by_card(trips, ["tap_out_timestamp", "payment_amount"])
    is_overlapping = F.col("tap_in_timestamp") < F.col("busy_until")
    return (
        ordered.with_measures(busy_until=greatest_before("tap_out_timestamp"))
        .rows()
        .groupBy("card_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_overlapping).alias("overlapping_trips"),
            F.min(F.when(is_overlapping, F.col("tap_in_timestamp"))).alias(
                "first_overlap_at"
            ),
            sum_if(is_overlapping, "payment_amount").alias("overlapping_fares"),
        )
        .where(F.col("overlapping_trips") > 0)
    )


def infer_tap_outs(trips: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Infer missing tap-out stops from the card's next boarding that day, or its first if there is no later one.

    A candidate is accepted only if it differs from the trip's tap-in stop and is served by the trip's corridor.
    """
    flagged = with_date_key(trips).withColumn(
        "is_open", F.col("tap_out_id").isNull() & F.col("tap_out_name").isNull()
    )
    ordered = order_trips_by_card(
        flagged, ["corridor_id", "tap_in_id", "is_open"], within=["date_key"]
    ).with_measures(
        next=following(F.struct("tap_in_id")),
        first=least_before(F.struct(*_TRIP_ORDER, "tap_in_id")),
    )
    is_last = F.col("next").isNull()
    candidate = F.when(is_last, F.col("first.tap_in_id")).otherwise(
        F.col("next.tap_in_id")
    )
    corridor_stops = distinct_join_keys(route_stops, "corridor_id", "stop_id").toDF(
        "served_by", "inferred_stop_id"
    )
    join_conditions = [
        F.col("served_by") == F.col("corridor_id"),
        F.col("inferred_stop_id") == candidate,
        ~candidate.eqNullSafe(F.col("tap_in_id")),
    ]
    method = (
        F.when(F.isnull("inferred_stop_id"), "none")
        .when(is_last, "first_boarding")
        .otherwise("next_boarding")
    )
    inferred = (
        ordered.rows().where("is_open").join(corridor_stops, join_conditions, "left")
    )
    return inferred.select(
        "transaction_id", "card_id", "inferred_stop_id", method.alias("method")
    )


def linked_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each card's consecutive trips into journeys across transfers."""
    return link_journeys(load_trips(spark, data_dir))


def corridor_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfers and wait times for each pair of corridors, for planning connections."""
    return summarize_transfers(load_trips(spark, data_dir))


def overlapping_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards with overlapping trips, which indicate shared cards, cloned cards or double charges."""
    return find_overlapping_trips(load_trips(spark, data_dir))


def tap_out_chaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the destination stop of trips with no tap-out using trip chaining."""
    return infer_tap_outs(
        load_trips(spark, data_dir), read_source(spark, data_dir, "route_stops")
    )
