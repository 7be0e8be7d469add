"""Cluster stops into largely self-contained travel zones, as a basis for fare zones and feeder planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import most_frequent, sum_if
from tapmart.network.flows import count_rides_by_stop_pair
from tapmart.operators.communities import detect_communities
from tapmart.operators.reshape import unpivot_roles
from tapmart.plans.silver import load_records, unpivot_taps
from tapmart.sources.scratch import materialize


def detect_travel_zones(records: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return one row per origin or destination stop with its zone; a higher ``resolution`` gives smaller zones.

    A zone takes the id of its busiest stop. ``rides`` counts rides that start or end at the stop, and
    ``rides_in_zone`` those with both endpoints in the same zone; ``zone_containment`` is that ratio over
    all ``zone_stops``. Community detection is initialised by grouping stops by their most frequent corridor.
    """
    edges = materialize(
        count_rides_by_stop_pair(records).toDF("source", "target", "weight")
    )
    tap_counts = (
        unpivot_taps(records, "id", keep=["corridor_id"])
        .groupBy("id", "corridor_id")
        .count()
    )
    main_corridor = most_frequent(
        "corridor_id", F.when(F.isnotnull("corridor_id"), F.col("count"))
    )
    initial_zone = F.coalesce(
        F.concat(F.lit("corridor "), main_corridor), F.concat(F.lit("stop "), "id")
    )
    zones = detect_communities(
        edges,
        tap_counts.groupBy("id").agg(initial_zone).toDF("node", "community"),
        resolution,
    )

    for endpoint in ("source", "target"):
        edges = edges.join(zones.toDF(endpoint, f"{endpoint}_zone"), endpoint)
    edges = edges.withColumn("stays", F.col("source_zone") == F.col("target_zone"))
    roles = [
        {"station_id": endpoint, "zone": f"{endpoint}_zone"}
        for endpoint in ("source", "target")
    ]
    endpoints = unpivot_roles(edges, roles, keep=["weight", "stays"])
    stops = endpoints.groupBy("station_id", "zone").agg(
        F.sum("weight").alias("rides"),
        sum_if(F.col("stays"), "weight").alias("rides_in_zone"),
    )
    zone_totals = stops.groupBy("zone").agg(
        most_frequent("station_id", "rides").alias("zone_id"),
        F.count("*").alias("zone_stops"),
        (F.sum("rides_in_zone") / F.sum("rides")).alias("zone_containment"),
    )
    return stops.join(zone_totals, "zone").select(
        "station_id",
        "zone_id",
        "rides",
        "rides_in_zone",
        "zone_stops",
        "zone_containment",
    )


def stop_travel_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops so that most trips start and end in the same zone."""
    return detect_travel_zones(load_records(spark, data_dir))
