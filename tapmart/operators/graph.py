"""Graph algorithms built from iterative joins and aggregations over a ``source``/``target`` edge list.

Every step aggregates before the shuffle, so high-degree nodes do not cause task skew. The algorithms run
to convergence with no iteration limit and checkpoint their state in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.operators.reshape import unpivot_roles, union_all
from tapmart.sources.scratch import iterate_until_converged, materialize


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return unpivot_roles(edges, [{"node": "source"}, {"node": "target"}]).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), so the number of iterations is logarithmic in the length of the longest path.
    """
    endpoints = ("source", "target")
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    links = materialize(links.distinct())
    stars = iterate_until_converged(
        links.where("node <> parent"),
        _run_star_steps,
        _find_non_star_nodes,
        steps_per_write=1,
    )
    self_loops = unpivot_roles(
        links,
        [{"node": endpoint, "parent": endpoint} for endpoint in ("node", "parent")],
    )
    return (
        self_loops.union(stars).groupBy("node").agg(F.min("parent").alias("component"))
    )


def _run_star_steps(links: DataFrame) -> DataFrame:
    """Repoint each link to its parent's smallest parent, then link each node's parents to the smallest of them."""

    def get_min_parents(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("parent").alias("lowest"))

    grandparents = get_min_parents(links).withColumnRenamed("node", "parent")
    links = links.join(grandparents, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        links.join(get_min_parents(links), "node")
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _find_non_star_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and at least one other link."""
    endpoints = unpivot_roles(
        links,
        [
            {"node": "node", "is_child": F.lit(True)},
            {"node": "parent", "is_child": F.lit(False)},
        ],
    )
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_child") & (F.count("*") > 1)).alias("tangled"))
        .where("tangled")
    )


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` with its minimum ``cost`` and the fewest ``hops`` at that cost.

    Edge ``cost`` must be a non-negative integer. Each step only relaxes edges from nodes that just improved.
    """
    transitions = _with_self_loops(
        edges.select("source", "target", F.col("cost").cast("long").alias("toll"))
    )
    is_self_loop = F.col("toll").isNull()
    path = F.when(is_self_loop, F.struct("cost", "hops")).otherwise(
        F.struct(
            (F.col("cost") + F.col("toll")).alias("cost"),
            (F.col("hops") + 1).alias("hops"),
        )
    )
    join_condition = (F.col("node") == F.col("source")) & (
        is_self_loop | F.col("improved")
    )
    best_path = F.min(
        F.struct(path.alias("path"), (~is_self_loop).alias("improved"))
    ).alias("best")

    def relax_edges(paths: DataFrame) -> DataFrame:
        relaxed = (
            paths.join(transitions, join_condition)
            .groupBy(F.col("target").alias("node"))
            .agg(best_path)
        )
        return relaxed.select("node", "best.path.*", "best.improved")

    initial_paths = start_nodes.selectExpr(
        "node", "0L AS cost", "0 AS hops", "true AS improved"
    )
    return iterate_until_converged(
        initial_paths,
        relax_edges,
        lambda paths: paths.where("improved"),
        steps_per_write=6,
    ).drop("improved")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to a relative tolerance. Edge ``weight`` must be positive.

    Solves ``mass = 1 + damping * inflow`` and normalizes the result to sum to 1, which handles dangling
    nodes without a global sum in each iteration. Once no node's mass changes by more than ``e`` in an
    iteration, every mass has a relative error of at most ``e``; normalization can double that.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    normalized_edges = edges.join(out_weights, "source").select(
        "source", "target", (F.col("weight") / F.col("total")).alias("share")
    )
    transitions = _with_self_loops(normalized_edges)
    inflow = F.coalesce(F.sum(F.col("mass") * F.col("share")), F.lit(0.0))
    mass_aggs = [
        (1 + damping * inflow).alias("mass"),
        F.max(F.when(F.isnull("share"), F.col("mass"))).alias("before"),
    ]
    join_condition = F.col("node") == F.col("source")
    not_converged = F.abs(F.col("mass") - F.col("before")) > tolerance / (2 + tolerance)

    def propagate_ranks(ranks: DataFrame) -> DataFrame:
        return (
            ranks.join(transitions, join_condition)
            .groupBy(F.col("target").alias("node"))
            .agg(*mass_aggs)
        )

    initial_ranks = transitions.where(F.isnull("share")).select(
        F.col("source").alias("node"), F.lit(1 / (1 - damping)).alias("mass")
    )
    ranks = iterate_until_converged(
        initial_ranks,
        propagate_ranks,
        lambda ranks: ranks.where(not_converged),
        steps_per_write=10,
    )
    return ranks.select(
        "node", (F.col("mass") / ranks.select(F.sum("mass")).scalar()).alias("score")
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop with null attributes to every node and materialize the edges.

    The self-loop carries a node's own state forward, so each step reads the state once and steps can be chained.
    """
    self_loops = get_nodes(edges).select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    return materialize(union_all([edges, self_loops]))
