"""Approximate nearest neighbour search by inner product, with a chi-square test for early termination.

Implements the SRS search (Sun et al., "Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index", 2014). A kd-tree yields a query's candidates in projected space, nearest
leaf first, and each is scored exactly. The search stops at the radius that, with the requested confidence,
would contain a vector scoring above the current k-th best. Queries visiting the same leaf are scored together.

Each query probes its nearest shard first. The k-th score found there sets a radius, and only shards within
it are probed next. A task holds one shard and one block of queries, both bounded in size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapmart.llm.batches import to_list_array, map_arrow_arrays
from tapmart.llm.kdtree import KdTree
from tapmart.llm.vector_index import Cells, Projection, VectorIndex, get_valid_vectors
from tapmart.operators.sizing import materialize_lookup
from tapmart.session import get_shuffle_partitions
from tapmart.sources.scratch import materialize

CONFIDENCE = 0.98

_LEAF_SIZE = 128
# Number of queries from a block that traverse the tree together.
_TRAVERSAL_BATCH_SIZE = 1024
# Number of scored pairs a task buffers before pruning to the top k.
_MAX_PENDING_CANDIDATES = 1 << 18
# Added to squared distances on the unit sphere, so that rounding error cannot exclude an exact duplicate.
_ROUNDING_TOLERANCE = 1e-9
_SHARD_RESULT_SCHEMA = (
    "query_id long, shard long, ids array<long>, scores array<double>, verified long"
)


def find_nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = 20,
    confidence: float = CONFIDENCE,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

    ``queries_df`` has ``vec_id`` and ``embedding``; invalid rows are dropped by ``get_valid_vectors``. Rows
    with the query's own id are excluded, and ties go to the smaller ``vec_id``. Each true neighbour is found
    with probability at least ``confidence``. If there are ``k`` or fewer candidates, all are returned.
    """
    shard_results_df = search_shards(index, queries_df, k, confidence, block_queries)
    hits_df = shard_results_df.select(
        "query_id", F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def measure_recall(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = 20,
    confidence: float = CONFIDENCE,
) -> float:
    """Return recall@k against an exhaustive search, or 1 if there are no true neighbours."""
    exact_df, approximate_df = (
        find_nearest_neighbours(index, queries_df, k, level)
        for level in (1.0, confidence)
    )
    hits_df = exact_df.select("query_id", "vec_id").join(
        approximate_df, ["query_id", "vec_id"], "left"
    )
    return hits_df.agg(
        F.coalesce(F.avg(F.isnotnull("rank").cast("int")), F.lit(1.0))
    ).first()[0]


def search_shards(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    confidence: float,
    block_queries: int,
) -> DataFrame:
    """Return the top ``ids`` and ``scores`` and the ``verified`` candidate count per query and probed ``shard``."""
    quantile = chi_square_quantile(confidence, degrees=index.projection.matrix.shape[1])
    searcher = _ShardSearcher(index.projection, index.cells, k, quantile)
    nearest_shard = map_arrow_arrays("vector", searcher.home_shards, "long").alias(
        "shard"
    )
    valid_queries_df = materialize(
        get_valid_vectors(queries_df).select(
            F.col("vec_id").alias("query_id"), "vector", nearest_shard
        )
    )
    first_pass_df = materialize(
        _probe_shards(
            index,
            valid_queries_df.withColumn("bar", F.lit(-math.inf)),
            searcher,
            block_queries,
        )
    )

    thresholds_df = first_pass_df.select(
        "query_id", F.coalesce(F.get("scores", k - 1), F.lit(-math.inf)).alias("bar")
    )
    candidate_shards = map_arrow_arrays(
        F.struct("vector", "bar"), searcher.shards_in_reach, "array<long>"
    )
    routed_df = materialize(
        valid_queries_df.join(thresholds_df, "query_id").withColumn(
            "further", F.array_remove(candidate_shards, F.col("shard"))
        )
    )
    probes_df = routed_df.select(
        "query_id", "vector", F.explode("further").alias("shard"), "bar"
    )
    return first_pass_df.union(_probe_shards(index, probes_df, searcher, block_queries))


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability`` for the given degrees of freedom."""
    if not 0 < probability <= 1:
        raise ValueError("the probability must be above 0 and at most 1")
    if probability == 1:
        return math.inf

    def cdf(value: float) -> float:
        powers = (degrees / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 3.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _probe_shards(
    index: VectorIndex,
    probes_df: DataFrame,
    searcher: _ShardSearcher,
    block_queries: int,
) -> DataFrame:
    """Search each probe's ``shard`` for scores of at least ``bar``, replicating the shard once per query block."""
    block_counts_df = materialize_lookup(
        probes_df.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("n_blocks")
        )
    )
    salted_probes_df = probes_df.join(block_counts_df, "shard").withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.col("n_blocks"))
    )
    replicated_shards_df = index.rows.join(block_counts_df, "shard").withColumn(
        "block", F.expr("explode(sequence(0, n_blocks - 1))")
    )
    # This stage is compute-heavy for its data size, so Spark must not coalesce the partitions.
    n_partitions = get_shuffle_partitions(probes_df.sparkSession)
    group_keys = ("shard", "block")
    left, right = (
        df.drop("n_blocks").repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (salted_probes_df, replicated_shards_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda block, shard: searcher.in_shard(block, shard), _SHARD_RESULT_SCHEMA
    )


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of the first ``max_copies`` occurrences of each distinct vector."""
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = row_bytes.argsort(kind="stable")
    exceeds_limit = np.zeros(len(order), bool)
    exceeds_limit[order[max_copies:]] = (
        row_bytes[order[max_copies:]] == row_bytes[order[:-max_copies]]
    )
    return np.flatnonzero(~exceeds_limit)


@dataclass(frozen=True)
class _ShardSearcher:
    """Executor-side query routing and shard search; ``stretch`` is the chi-square quantile of the stopping test."""

    projection: Projection
    cells: Cells
    k: int
    stretch: float

    def home_shards(self, vectors: pa.Array) -> pa.Array:
        points = (
            self.projection.of_query(query)[0]
            for query in self.projection.as_matrix(vectors)
        )
        return pa.array(
            [self.cells.nearest_shard(point) for point in points], pa.int64()
        )

    def shards_in_reach(self, queries: pa.StructArray) -> pa.Array:
        projected = map(
            self.projection.of_query, self.projection.as_matrix(queries.field("vector"))
        )
        shards = [
            self.cells.shards_within(point, self._squared_radius(threshold, max_score))
            for (point, max_score), threshold in zip(
                projected, queries.field("bar").to_pylist(), strict=True
            )
        ]
        return pa.array(shards, pa.list_(pa.int64()))

    def in_shard(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids, vectors = shard["vec_id"].to_numpy(), self.projection.as_matrix(
            shard["vector"].combine_chunks()
        )
        # Ties go to the smaller id, so keep only the first k copies of a vector, plus one in case the query is among them.
        row_indices = _limit_duplicates(vectors, self.k + 1)
        ids, vectors = ids[row_indices], vectors[row_indices]
        tree = KdTree(self.projection.of_stored(vectors), _LEAF_SIZE)
        batches = (
            queries.slice(start, _TRAVERSAL_BATCH_SIZE)
            for start in range(0, len(queries), _TRAVERSAL_BATCH_SIZE)
        )
        return pa.concat_tables(
            self._walk(batch, tree, ids, vectors) for batch in batches
        )

    def _walk(
        self, queries: pa.Table, tree: KdTree, ids: np.ndarray, vectors: np.ndarray
    ) -> pa.Table:
        query_vectors = self.projection.as_matrix(queries["vector"].combine_chunks())
        points, max_scores = map(
            np.array, zip(*map(self.projection.of_query, query_vectors), strict=True)
        )
        query_ids = queries["query_id"].to_numpy()
        n_verified = np.zeros(len(query_vectors), np.int64)
        top_k = _TopK(self.k, queries["bar"].to_numpy())
        for query_indices, row_indices, in_radius in tree.outward(
            points, lambda: self._squared_radius(top_k.settle(), max_scores)
        ):
            # Unlike a matrix product, einsum sums every pair in the same order, so duplicates get identical scores.
            scores = np.einsum(
                "qj,rj->qr", query_vectors[query_indices], vectors[row_indices]
            )
            n_verified[query_indices] += in_radius.sum(axis=1)
            is_candidate = (scores >= top_k.bars[query_indices, None]) & (
                ids[row_indices] != query_ids[query_indices, None]
            )
            query_pos, row_pos = np.nonzero(in_radius & is_candidate)
            top_k.offer(
                query_indices[query_pos],
                ids[row_indices[row_pos]],
                scores[query_pos, row_pos],
            )
        key_columns = {name: queries[name] for name in ("query_id", "shard")}
        return pa.table(key_columns | top_k.as_columns() | {"verified": n_verified})

    def _squared_radius(self, threshold: ArrayLike, max_score: ArrayLike) -> ArrayLike:
        """Return the squared projected radius covering scores of at least ``threshold`` at the requested confidence."""
        return self.stretch * (2 - 2 * threshold / max_score + _ROUNDING_TOLERANCE)


class _TopK:
    """Tracks the top ``k`` rows per query in a block; ``bars`` holds the score thresholds for new candidates."""

    def __init__(self, k: int, thresholds: np.ndarray):
        self._k, self.bars = k, thresholds.copy()
        self._offers = [(np.zeros(0, np.intp), np.zeros(0, np.int64), np.zeros(0))]
        self._n_unsettled = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self._offers.append((query_indices, ids, scores))
        self._n_unsettled += len(ids)
        if self._n_unsettled > _MAX_PENDING_CANDIDATES:
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune the buffered candidates to the top ``k`` per query and return the updated score thresholds."""
        query_indices, ids, scores = map(
            np.concatenate, zip(*self._offers, strict=True)
        )
        order = np.lexsort([ids, -scores, query_indices])
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_indices = order[ranks < self._k]
        kth_indices = order[ranks == self._k - 1]
        self._offers, self._n_unsettled = [
            (query_indices[top_indices], ids[top_indices], scores[top_indices])
        ], 0
        self.bars[query_indices[kth_indices]] = scores[kth_indices]
        return self.bars

    def as_columns(self) -> dict[str, pa.Array]:
        self.settle()
        ((query_indices, ids, scores),) = self._offers
        offsets = np.searchsorted(query_indices, np.arange(len(self.bars) + 1))
        return {
            "ids": to_list_array(offsets, ids),
            "scores": to_list_array(offsets, scores),
        }
