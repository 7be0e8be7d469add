"""Entity resolution for stops: map stop ids and name variants to physical stops."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import zero_if_null, sum_if
from tapmart.functions.geo import haversine_distance_m, has_gps_fix
from tapmart.functions.names import normalize_name, edit_similarity
from tapmart.operators.dedup import keep_first, filter_not_null
from tapmart.operators.graph import connected_components
from tapmart.operators.proximity import join_within_radius
from tapmart.operators.reshape import union_all
from tapmart.plans.silver import load_records, unpivot_taps
from tapmart.schemas import UNKNOWN_ID
from tapmart.sources.catalog import read_source
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

# Two observations are the same stop if they share a location, or are nearby and have similar names.
SAME_LOCATION_RADIUS_M = 20
NEARBY_RADIUS_M = 100
MIN_NAME_SIMILARITY = 0.75

# Coordinates are rounded to this many decimal places for aggregation, giving grid cells of about 11 metres.
_CELL_DECIMALS = 4


def clean_stop_id(id_col: str) -> Column:
    """Return the stop id, or null if it is empty or the ``UNKNOWN_ID`` sentinel."""
    return F.when(~F.col(id_col).isin("", UNKNOWN_ID), F.col(id_col))


def find_identity_groups(records: DataFrame) -> DataFrame:
    """Group stop ids into connected components, where ids that share a name are linked."""
    taps = unpivot_taps(filter_not_null(records, "card_id"), "id", "name").where(
        clean_stop_id("id").isNotNull()
    )
    stop_names = materialize(
        taps.select("id", F.nullif("name", F.lit("")).alias("name")).distinct()
    )
    # Linking each id to the minimum id for its name connects them all without generating every pair.
    min_ids = stop_names.groupBy("name").agg(F.min("id").alias("least_id"))
    edges = stop_names.join(min_ids, "name", "left").selectExpr(
        "id AS source", "coalesce(least_id, id) AS target"
    )
    groups = connected_components(edges).toDF("station_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("station_id", "group_id", "group_size")


@dataclass(frozen=True)
class StopMatcher:
    """Matches the stops observed in taps with a card id to the operator's stop register.

    Every registered id is a physical stop. An unregistered id is mapped to the registered stop that it
    matches by position and name; the remaining ids are clustered into unregistered stops by the same rule.
    A tap then resolves to the stop of its id or, if it has no id, is matched directly.
    """

    sites: DataFrame
    sightings: DataFrame

    @classmethod
    def of(cls, records: DataFrame, stop_register: DataFrame) -> StopMatcher:
        """Run stop matching. Only the first step scans the records; later steps use the aggregated observations."""
        observations = materialize(_aggregate_observations(records))
        sites = materialize(
            _with_physical_stops(materialize(_build_sites(observations, stop_register)))
        )
        return cls(sites, materialize(_resolve_observation_stops(observations, sites)))

    def crosswalk(self) -> DataFrame:
        """Map each observed id and name to its ``stop_id`` (null if unmatched) and match method, ``matched_by``.

        Taps that share a name and have no id can resolve to several stops, producing one row per stop.
        """
        return self.sightings.groupBy(
            "seen_id", "seen_name", "stop_id", "matched_by"
        ).agg(F.sum("taps").alias("taps"))

    def master(self) -> DataFrame:
        """Return one row per physical stop, with its most recently used id and counts of ids, spellings and taps."""
        stops = self.sites.groupBy("stop_id").agg(
            _preferred_value("name").alias("stop_name"),
            _preferred_value("position")["latitude"].alias("stop_latitude"),
            _preferred_value("position")["longitude"].alias("stop_longitude"),
            F.bool_or("is_listed").alias("is_listed"),
            F.count("*").alias("n_ids"),
        )
        usage = self.sightings.groupBy("stop_id").agg(
            F.max(F.when(F.isnotnull("id"), F.struct("last_seen", "id")))["id"].alias(
                "latest_id"
            ),
            F.count_distinct("seen_name").alias("n_spellings"),
            F.sum("taps").alias("taps"),
        )
        return stops.join(usage, "stop_id", "left").fillna(0, ["n_spellings", "taps"])


def _aggregate_observations(records: DataFrame) -> DataFrame:
    """Count taps by id, name and position. Taps without a card id come from card reader tests and are excluded."""
    coords = ("latitude", "longitude")
    grid_cell = F.when(
        has_gps_fix(coords),
        F.struct(*[F.round(axis, _CELL_DECIMALS).alias(axis) for axis in coords]),
    )
    return (
        unpivot_taps(
            filter_not_null(records, "card_id"), "id", "name", "timestamp", *coords
        )
        .groupBy(
            F.col("id").alias("seen_id"),
            F.col("name").alias("seen_name"),
            grid_cell.alias("position"),
        )
        .agg(F.count("*").alias("taps"), F.max("timestamp").alias("last_seen"))
        .where("seen_id IS NOT NULL OR seen_name IS NOT NULL OR position IS NOT NULL")
        .withColumns(
            {"id": clean_stop_id("seen_id"), "plain": normalize_name("seen_name")}
        )
    )


def _build_sites(observations: DataFrame, stop_register: DataFrame) -> DataFrame:
    """Return one row per registered or observed id.

    The name and position come from the register, falling back to the most frequent values in the taps.
    """
    registered = _deduplicate_stop_register(observations, stop_register).withColumn(
        "is_listed", F.lit(True)
    )
    observed = observations.selectExpr(
        "id", "nullif(seen_name, '') AS name", "position", "false AS is_listed", "taps"
    )
    combined = filter_not_null(union_all([registered, observed]), "id")
    value_counts = combined.groupingSets(
        [("id", "name"), ("id", "position")], "id", "name", "position"
    ).agg(
        F.bool_or("is_listed").alias("is_listed"),
        zero_if_null(F.sum("taps")).alias("taps"),
    )
    sites = value_counts.groupBy("id").agg(
        _preferred_value("name").alias("name"),
        _preferred_value("position").alias("position"),
        F.bool_or("is_listed").alias("is_listed"),
        F.max("taps").alias("taps"),
    )
    return sites.withColumn("plain", normalize_name("name"))


def _deduplicate_stop_register(
    observations: DataFrame, stop_register: DataFrame
) -> DataFrame:
    """Keep one whole register row per id: the nearest to its taps, then the one whose name matches the most taps."""
    position = F.struct(
        F.col("stop_lat").alias("latitude"), F.col("stop_lon").alias("longitude")
    )
    entries = stop_register.select(
        clean_stop_id("stop_id").alias("id"),
        F.nullif("stop_name", F.lit("")).alias("name"),
        F.when(has_gps_fix(("stop_lat", "stop_lon")), position).alias("position"),
    )
    taps = observations.selectExpr("id", "seen_name", "position AS seen_at", "taps")
    distance = haversine_distance_m(
        *(
            (f"{column}.latitude", f"{column}.longitude")
            for column in ("position", "seen_at")
        )
    )
    scored = (
        entries.distinct()
        .join(taps, "id", "left")
        .groupBy(*entries.columns)
        .agg(
            # Use log distance so that a few taps with outlier coordinates do not dominate the score.
            F.sum(F.col("taps") * F.log1p(distance)).alias("remoteness"),
            sum_if(F.col("seen_name") == F.col("name"), "taps").alias("named_taps"),
        )
    )
    order_by = [
        F.isnull("position"),
        "remoteness",
        F.desc("named_taps"),
        F.desc("name"),
        "position",
    ]
    return keep_first(scored, ["id"], order_by).select(*entries.columns)


def _preferred_value(column: str) -> Column:
    """Pick a group's non-null value of ``column``, preferring registered values, then the highest tap count."""
    return F.max(F.when(F.isnotnull(column), F.struct("is_listed", "taps", column)))[
        column
    ]


def _with_physical_stops(sites: DataFrame) -> DataFrame:
    """Add each site's ``stop_id``."""
    registered, unregistered = (
        sites.where(cond).withColumn("stop_id", F.col("id"))
        for cond in ("is_listed", "NOT is_listed")
    )
    recoded = materialize(
        _select_best_match(unregistered.drop("stop_id"), ["id"], registered)
    )
    unmatched = unregistered.join(recoded, "id", "left_anti")
    edges = _find_candidate_matches(unmatched.drop("stop_id"), unmatched).selectExpr(
        "id AS source", "stop_id AS target"
    )
    stop_ids = recoded.select("id", "stop_id").union(connected_components(edges))
    return sites.join(stop_ids, "id", "left").withColumn(
        "stop_id", F.coalesce("stop_id", "id")
    )


def _resolve_observation_stops(observations: DataFrame, sites: DataFrame) -> DataFrame:
    """Resolve each observation's ``stop_id`` by id, falling back to position, then to an unambiguous name."""
    matched_by_id = observations.join(sites.select("id", "stop_id"), "id").withColumn(
        "matched_by",
        F.when(F.col("id") == F.col("stop_id"), "id").otherwise("recoded_id"),
    )
    dedup_keys = ["seen_id", "seen_name", "position"]
    without_id = observations.where(F.isnull("id"))
    name_lookup = sites.groupBy("plain").agg(
        F.when(F.min("stop_id") == F.max("stop_id"), F.min("stop_id")).alias("stop_id")
    )
    fallback_matches = [
        _select_best_match(without_id, dedup_keys, sites).withColumn(
            "matched_by", F.lit("position")
        ),
        without_id.join(name_lookup, "plain", "left").withColumn(
            "matched_by", F.when(F.isnotnull("stop_id"), "name")
        ),
    ]
    position_first = F.col("matched_by").eqNullSafe("position").desc()
    return matched_by_id.unionByName(
        keep_first(union_all(fallback_matches), dedup_keys, [position_first])
    )


def _select_best_match(df: DataFrame, keys: list[str], stops: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a stop, with the best ``stop_id`` by name similarity, then distance."""
    best_matches = keep_first(
        _find_candidate_matches(df, stops),
        keys,
        [F.desc("similarity"), "distance_m", "stop_id"],
    )
    return best_matches.select(*df.columns, "stop_id")


def _find_candidate_matches(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Join each row to its candidate stops. Names are compared only for pairs within ``NEARBY_RADIUS_M``."""
    # Keep only the minimum id per name and position, to avoid a join explosion when many stops share them.
    distinct_stops = (
        filter_not_null(stops, "position")
        .groupBy("plain", "position")
        .agg(F.min("stop_id"))
    )
    candidates = distinct_stops.toDF("stop_plain", "stop_position", "stop_id")
    coords, stop_coords = (
        (f"{column}.latitude", f"{column}.longitude")
        for column in ("position", "stop_position")
    )
    nearby_pairs = join_within_radius(
        filter_not_null(df, "position"),
        coords,
        candidates,
        stop_coords,
        NEARBY_RADIUS_M,
    )
    scored = nearby_pairs.withColumn(
        "similarity", edit_similarity("plain", "stop_plain")
    )
    return scored.where(
        (F.col("distance_m") <= SAME_LOCATION_RADIUS_M)
        | (F.col("similarity") >= MIN_NAME_SIMILARITY)
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stop ids linked by shared names, to find re-coded, renamed and same-name stops."""
    return find_identity_groups(load_records(spark, data_dir))


def station_master_matching(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Rebuild the master table of physical stops and the crosswalk that maps observed ids and names to it."""
    matcher = StopMatcher.of(
        load_records(spark, data_dir), read_source(spark, data_dir, "stop_register")
    )
    warehouse = Warehouse.at(spark, target)
    warehouse.publish("station_crosswalk", matcher.crosswalk())
    return warehouse.publish("station_master", matcher.master())


def station_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observed stop id and spelling to its physical stop, for re-keying trips and correcting the register."""
    return StopMatcher.of(
        load_records(spark, data_dir), read_source(spark, data_dir, "stop_register")
    ).crosswalk()
