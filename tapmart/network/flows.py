"""Origin-destination (OD) passenger flows and the station-corridor bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.analytics.dashboards import count_station_taps
from tapmart.analytics.journeys import link_personal_journeys
from tapmart.analytics.ride_times import filter_known_stop_pairs
from tapmart.functions.columns import most_frequent
from tapmart.functions.times import is_weekend, seconds_between
from tapmart.operators.dedup import distinct_non_null
from tapmart.operators.fitting import fit_to_margins
from tapmart.operators.graph import page_rank
from tapmart.operators.reshape import unpivot_roles
from tapmart.plans.silver import load_records, load_silver, load_trips
from tapmart.schemas import UNKNOWN_ID
from tapmart.sources.catalog import read_source
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

OD_PAIR_KEYS = ("origin_id", "destination_id")


def count_rides_by_stop_pair(records: DataFrame) -> DataFrame:
    """Count distinct ``rides`` per OD pair of known stops, excluding same-stop rides."""
    rides = filter_known_stop_pairs(records).where("origin_id <> destination_id")
    return (
        distinct_non_null(rides, "transaction_id", *OD_PAIR_KEYS)
        .groupBy(*OD_PAIR_KEYS)
        .agg(F.count("*").alias("rides"))
    )


def count_transactions_by_stop(records: DataFrame, stop_col: str) -> DataFrame:
    """Count distinct ``transactions`` for each value of ``stop_col``."""
    return (
        distinct_non_null(records, "transaction_id", stop_col)
        .groupBy(stop_col)
        .agg(F.count("*").alias("transactions"))
    )


def build_demand_matrix(silver: DataFrame) -> DataFrame:
    """Aggregate trips, cards and revenue per OD pair of known stops, and add the reverse-direction trip count."""
    od_pairs = (
        filter_known_stop_pairs(silver)
        .groupBy(*OD_PAIR_KEYS)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_weekend("tap_in_timestamp")).alias("weekend_trips"),
            F.count_distinct("card_id").alias("cards"),
            F.sum("payment_amount").alias("revenue"),
        )
    )
    two_way_trips = F.sum("trips").over(
        Window.partitionBy(F.least(*OD_PAIR_KEYS), F.greatest(*OD_PAIR_KEYS))
    )
    outbound_trips = F.when(F.col("origin_id") == F.col("destination_id"), 0).otherwise(
        F.col("trips")
    )
    return od_pairs.withColumn("reverse_trips", two_way_trips - outbound_trips)


def build_journey_matrix(journeys: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Aggregate end-to-end journeys per OD pair of distinct known stops, flagging pairs that share a corridor."""
    od_pairs = (
        journeys.where(
            (F.col("origin_id") != F.col("destination_id"))
            & ~F.lit(UNKNOWN_ID).isin(*map(F.col, OD_PAIR_KEYS))
        )
        .groupBy(*OD_PAIR_KEYS)
        .agg(
            F.count("*").alias("journeys"),
            F.count_if(F.col("legs") > 1).alias("journeys_with_change"),
            F.avg(seconds_between("started_at", "ended_at")).alias("mean_seconds"),
        )
    )
    corridors_by_stop = route_stops.groupBy("stop_id").agg(F.collect_set("corridor_id"))
    with_corridors = od_pairs
    for key in OD_PAIR_KEYS:
        with_corridors = with_corridors.join(
            corridors_by_stop.toDF(key, f"{key}_corridors"), key, "left"
        )
    has_direct_bus = F.arrays_overlap(
        *[f"{key}_corridors" for key in OD_PAIR_KEYS]
    ).eqNullSafe(True)
    return with_corridors.select(
        *od_pairs.columns, has_direct_bus.alias("has_direct_bus")
    )


def build_balanced_matrix(records: DataFrame, iterations: int = 10) -> DataFrame:
    """Scale the observed OD matrix to the total tap-ins per origin and total tap-outs per destination."""
    cells = count_rides_by_stop_pair(records).toDF("row", "column", "seed")
    for axis, stop_col in (("row", "tap_in_id"), ("column", "tap_out_id")):
        cells = cells.join(
            count_transactions_by_stop(records, stop_col).toDF(axis, f"{axis}_target"),
            axis,
        )
    fitted = fit_to_margins(materialize(cells), iterations)
    return fitted.select("row", "column", "seed", "fitted").toDF(
        *OD_PAIR_KEYS, "observed", "balanced"
    )


def compute_stop_pagerank(records: DataFrame) -> DataFrame:
    """Compute each stop's outbound and inbound ride counts and its PageRank in the ride graph."""
    edges = materialize(
        count_rides_by_stop_pair(records).toDF("source", "target", "weight")
    )
    zero = F.lit(0).cast("long")
    roles = [
        {"node": "source", "out": "weight", "in": zero},
        {"node": "target", "out": zero, "in": "weight"},
    ]
    rides = (
        unpivot_roles(edges, roles)
        .groupBy("node")
        .agg(F.sum("out").alias("rides_out"), F.sum("in").alias("rides_in"))
    )
    return rides.join(page_rank(edges), "node").withColumnRenamed("node", "station_id")


def build_corridor_bridge(silver: DataFrame) -> DataFrame:
    """Return one row per known station and corridor that share a trip, weighted by its share of the station's taps."""
    tap_counts = materialize(
        count_station_taps(
            silver.where(F.col("corridor_id") != UNKNOWN_ID), "corridor_id"
        )
    )
    station_totals = tap_counts.groupBy("station_id").agg(
        F.count("*").alias("n_corridors"),
        F.sum("taps").alias("all_taps"),
        most_frequent("corridor_id", "taps").alias("main_corridor_id"),
    )
    return tap_counts.join(station_totals, "station_id").selectExpr(
        "station_id",
        "corridor_id",
        "tap_ins",
        "tap_outs",
        "n_corridors",
        "taps / all_taps AS weight",
        "corridor_id = main_corridor_id AS is_main",
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stop-to-stop demand matrix."""
    columns = (
        "card_id",
        "tap_in_id",
        "tap_out_id",
        "tap_in_timestamp",
        "payment_amount",
    )
    return build_demand_matrix(load_silver(spark, data_dir, "transaction", columns))


def journey_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stop-to-stop demand across transfers, to identify candidates for a direct route."""
    return build_journey_matrix(
        link_personal_journeys(load_trips(spark, data_dir)),
        read_source(spark, data_dir, "route_stops"),
    )


def origin_destination_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the OD matrix up to total boardings, to account for trips without a tap-out."""
    return build_balanced_matrix(load_records(spark, data_dir))


def stop_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stops by their centrality in the passenger flow network rather than by tap counts alone."""
    return compute_stop_pagerank(load_records(spark, data_dir))


def station_corridor_bridge(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Rebuild the many-to-many bridge table between stations and corridors."""
    silver = load_silver(
        spark, data_dir, "transaction", ("corridor_id", "tap_in_id", "tap_out_id")
    )
    return Warehouse.at(spark, target).publish(
        "station_corridor_bridge", build_corridor_bridge(silver)
    )
