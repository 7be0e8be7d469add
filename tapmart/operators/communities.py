"""Modularity-based community detection for weighted graphs."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapmart.functions.columns import most_frequent, zero_if_null, sum_if
from tapmart.operators.dedup import keep_first
from tapmart.operators.reshape import unpivot_roles
from tapmart.sources.scratch import iterate_until_converged, materialize

# Gains below this fraction of the modularity may be floating-point error.
_GAIN_TOLERANCE = 1e-9
# If moves still conflict among nodes above this fraction of the top gain, fall back to moving a single node.
_MAX_SHARE = 0.5


def detect_communities(
    edges: DataFrame, seeds: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign a ``community`` to each ``node`` in ``edges`` (``source``, ``target``, positive ``weight``).

    ``seeds`` holds every node's initial community. Communities are merged while modularity improves, then
    nodes are moved to their best neighbouring community until it stops improving. A higher ``resolution``
    gives smaller communities. Edges are treated as undirected, and the result is deterministic.
    """
    directions = [
        {"source": "source", "target": "target"},
        {"source": "target", "target": "source"},
    ]
    links = unpivot_roles(edges.where("source <> target"), directions, keep=["weight"])
    degrees = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").cast("double").alias("degree")
    )
    members = materialize(
        degrees.join(seeds, "node").select("node", "degree", "community")
    )
    # Null model: the expected weight between two node sets is this factor times the product of their degrees.
    chance = resolution / (members.agg(F.sum("degree")).first()[0] or 1)

    members = iterate_until_converged(
        members,
        partial(_merge, links, chance),
        lambda nodes: nodes.where("moved"),
        steps_per_write=1,
    )
    return _refine_communities(links, chance, members).select("node", "community")


def _merge(links: DataFrame, chance: float, members: DataFrame) -> DataFrame:
    """Run one merge round in which each community selects its most strongly connected neighbour.

    When two communities select each other, the larger becomes a merge target (``host``). It absorbs the
    communities that selected it, strongest connection first, while each merge still increases modularity.
    """
    member_volumes = _with_volumes(members)
    for endpoint, role in (("source", "guest"), ("target", "host")):
        links = links.join(
            member_volumes.select("node", "community", "volume").toDF(
                endpoint, role, f"{role}_volume"
            ),
            endpoint,
        )
    community_edges = (
        links.where("guest <> host")
        .groupBy("guest", "guest_volume", "host", "host_volume")
        .agg(F.sum("weight").alias("weight"))
    )
    pair_key = [F.least("guest", "host"), F.greatest("guest", "host")]
    affinity_order = [
        F.expr("guest_volume * host_volume / weight"),
        F.xxhash64(*pair_key),
        *pair_key,
    ]
    is_mutual = F.count("*").over(Window.partitionBy(*pair_key)) == 2
    candidates = keep_first(community_edges, ["guest"], affinity_order).withColumn(
        "mutual", is_mutual
    )

    host_window = Window.partitionBy("host").orderBy(*affinity_order)
    is_host = F.first(
        F.expr("mutual AND (guest_volume, guest) < (host_volume, host)")
    ).over(host_window)
    running_volume = (
        F.col("host_volume")
        + F.sum("guest_volume").over(host_window)
        - F.col("guest_volume")
    )
    flagged = candidates.withColumn(
        "accepted",
        is_host & (F.col("weight") > chance * F.col("guest_volume") * running_volume),
    )
    merges = flagged.where("accepted").selectExpr("guest AS community", "host")
    return members.join(merges, "community", "left").selectExpr(
        "node",
        "degree",
        "coalesce(host, community) AS community",
        "host IS NOT NULL AS moved",
    )


def _refine_communities(
    links: DataFrame, chance: float, members: DataFrame
) -> DataFrame:
    """Reassign nodes until no single-node move would increase modularity.

    Simultaneous moves can cancel each other's gains. A sweep that does not improve modularity is discarded
    and retried with only the highest-gain nodes. Moving just the top node always improves it.
    """
    state = _Sweep.of(links, chance, members)
    gain_fraction = 0.0
    while state.top_gain > _GAIN_TOLERANCE * abs(state.modularity):
        should_move = (
            F.col("node") == state.top_node
            if gain_fraction > _MAX_SHARE
            else F.col("gain") > gain_fraction * state.top_gain
        )
        reassigned = state.nodes.withColumn(
            "community",
            F.when(should_move, F.col("option")).otherwise(F.col("community")),
        )
        candidate = _Sweep.of(links, chance, reassigned)
        if candidate.modularity > state.modularity:
            state = candidate
            gain_fraction = 0.0 if gain_fraction > _MAX_SHARE else gain_fraction
        elif gain_fraction > _MAX_SHARE:
            break
        else:
            gain_fraction = (1 + gain_fraction) / 2
    return state.nodes


class _Sweep(NamedTuple):
    """Materialized ``nodes`` with their best community (``option``) and its ``gain``. Modularity is in weight units."""

    nodes: DataFrame
    modularity: float
    top_gain: float
    top_node: object

    @classmethod
    def of(cls, links: DataFrame, chance: float, members: DataFrame) -> _Sweep:
        member_volumes = _with_volumes(members.select("node", "degree", "community"))
        neighbours = links.join(
            member_volumes.withColumnRenamed("node", "target"), "target"
        )
        candidate_edges = neighbours.selectExpr(
            "source AS node", "community AS option", "volume", "weight"
        )
        candidate_edges = candidate_edges.union(
            member_volumes.select("node", "community", "volume", F.lit(0))
        )
        candidates = candidate_edges.groupBy("node", "option", "volume").agg(
            F.sum("weight").alias("weight")
        )
        candidates = candidates.join(
            members.select("node", "degree", "community"), "node"
        )

        is_current = F.col("option") == F.col("community")
        volume_without_node = F.col("volume") - F.when(
            is_current, F.col("degree")
        ).otherwise(0)
        score = F.col("weight") - chance * F.col("degree") * volume_without_node
        current_score = sum_if(is_current, score)
        nodes = candidates.groupBy("node", "degree", "community").agg(
            most_frequent("option", score).alias("option"),
            current_score.alias("fit"),
            (F.max(score) - current_score).alias("gain"),
        )
        nodes = materialize(nodes)
        totals = nodes.agg(
            zero_if_null(F.sum("fit")),
            zero_if_null(F.max("gain")),
            most_frequent("node", "gain"),
        )
        return cls(nodes, *totals.first())


def _with_volumes(members: DataFrame) -> DataFrame:
    return members.join(
        members.groupBy("community").agg(F.sum("degree").alias("volume")), "community"
    )
