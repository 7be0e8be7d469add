"""Shortest paths from the hub (the busiest stop), by bus count on planned routes and by observed travel time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.analytics.ride_times import filter_known_stop_pairs, get_timed_rides
from tapmart.functions.columns import zero_if_null
from tapmart.network.flows import OD_PAIR_KEYS, count_transactions_by_stop
from tapmart.operators.graph import shortest_paths, get_nodes
from tapmart.operators.quantiles import compute_distribution, percentile
from tapmart.operators.ranking import top_k
from tapmart.operators.reshape import unpivot_roles
from tapmart.plans.silver import load_records
from tapmart.sources.catalog import read_source
from tapmart.sources.scratch import materialize


def compute_min_buses_from_hub(records: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Compute each planned stop's boardings and the minimum number of buses from the hub (null if unreachable).

    Corridors are also graph nodes: boarding costs 1 and alighting costs 0. This needs two edges
    per planned stop instead of one for every pair of stops on a corridor.
    """
    boardings = count_transactions_by_stop(records, "tap_in_id").withColumnRenamed(
        "tap_in_id", "stop_id"
    )
    stops = route_stops.select("stop_id").distinct().join(boardings, "stop_id", "left")
    stop_node = F.concat(F.lit("stop "), "stop_id")
    corridor_node = F.concat(F.lit("corridor "), "corridor_id")
    stops = materialize(
        stops.select(
            "stop_id",
            stop_node.alias("node"),
            zero_if_null("transactions").alias("boardings"),
        )
    )
    edge_specs = [
        {"source": stop_node, "target": corridor_node, "cost": F.lit(1)},
        {"source": corridor_node, "target": stop_node, "cost": F.lit(0)},
    ]
    edges = unpivot_roles(
        route_stops.select("corridor_id", "stop_id").distinct(), edge_specs
    )
    paths = shortest_paths(edges, top_k(stops, "boardings", "stop_id", 1))
    return stops.join(paths, "node", "left").selectExpr(
        "stop_id AS station_id", "boardings", "int(cost) AS buses"
    )


def compute_travel_times_from_hub(
    records: DataFrame, transfer_seconds: int = 300
) -> DataFrame:
    """Compute the shortest travel time from the hub to each observed stop, weighting edges by median ride time."""
    rides = get_timed_rides(
        filter_known_stop_pairs(records).where("origin_id <> destination_id"),
        *OD_PAIR_KEYS,
    )
    ride_times = compute_distribution(
        rides.withColumn("seconds", F.floor("seconds")), OD_PAIR_KEYS, "seconds"
    )
    # Add a transfer penalty to every edge; the first leg is not a transfer, so its penalty is subtracted at the end.
    edges = ride_times.groupBy(*OD_PAIR_KEYS).agg(
        percentile("seconds", 50) + transfer_seconds, F.sum("n_equal")
    )
    edges = materialize(edges.toDF("source", "target", "cost", "rides"))
    departures = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("rides").alias("rides")
    )
    paths = shortest_paths(edges, top_k(departures, "rides", "node", 1))
    first_leg_penalty = F.when(F.col("hops") > 0, transfer_seconds).otherwise(0)
    return (
        get_nodes(edges)
        .join(paths, "node", "left")
        .select("node", F.col("cost") - first_leg_penalty, "hops")
        .toDF("station_id", "travel_seconds", "links")
    )


def fewest_buses_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of buses needed to reach each planned stop from the busiest stop."""
    return compute_min_buses_from_hub(
        load_records(spark, data_dir), read_source(spark, data_dir, "route_stops")
    )


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest stop to every other stop by chaining observed rides."""
    return compute_travel_times_from_hub(load_records(spark, data_dir))
