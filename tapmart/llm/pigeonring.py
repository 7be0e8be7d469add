"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

The bits are arranged in a ring of ``m`` segments. If two fingerprints differ in at most ``t`` bits, there is
a start segment from which every chain of ``l`` consecutive segments has at most ``l * t / m`` differing bits.
Chains with an error budget of zero must match exactly, so they serve as a shuffle key. Within a bucket, the
longer chains prune candidate pairs before the full Hamming distance check. There are no false negatives.

The members of an oversized bucket share its key bits, so the remaining bits form a smaller ring to which the
same principle applies. Buckets are split recursively until none is oversized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.llm.batches import (
    list_offsets,
    offsets_to_parent_indices,
    configure_workers,
    slice_by_size,
)
from tapmart.operators.reshape import union_all
from tapmart.operators.sizing import materialize_lookup

_ALL_BITS = -1
_BUCKET_KEYS = ["ring", "start", "free", "agreed"]
_MEMBERS_PER_SLICE = 1 << 14


@dataclass(frozen=True)
class Chains:
    """Chain bitmasks and error budgets for a maximum Hamming distance. Bitmasks are signed 64-bit integers."""

    max_distance: int

    @property
    def budgets(self) -> list[int]:
        """The number of differing bits allowed in a chain of 1, 2, ... segments, up to the whole ring."""
        n_segments = 2 * self.max_distance + 1
        return [
            length * self.max_distance // n_segments
            for length in range(1, n_segments + 1)
        ]

    def masks(self, ring: int, start: int) -> list[int]:
        """Return bitmasks for the chains of 1, 2, ... segments of ``ring`` that begin at segment ``start``."""
        bits = np.left_shift(1, np.arange(64, dtype=np.int64))
        segments = [
            int(part.sum())
            for part in np.array_split(bits[bits & ring != 0], len(self.budgets))
        ]
        return list(accumulate(segments[start:] + segments[:start]))

    def free_bits(self, ring: int) -> list[int]:
        """Return, for each start segment, a mask of the bits of ``ring`` outside the longest zero-budget chain."""
        return [
            ring & ~self.masks(ring, start)[self.budgets.count(0) - 1]
            for start in range(len(self.budgets))
        ]


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int = 2, max_bucket_size: int = 1024
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must have distinct, non-null ``fingerprint`` values and should be materialized. No task
    holds a bucket larger than ``max_bucket_size``, and each reduces its pairs to at most one edge per member.
    """
    chains = Chains(max_distance)
    is_splittable = F.bit_count("free") >= len(chains.budgets)
    members_df = fingerprints_df.withColumn("ring", _long_literal(_ALL_BITS))
    rings = [_ALL_BITS]
    final_assignment_dfs = []
    while rings:
        assignments_df = _assign_buckets(members_df, rings, chains)
        oversized_df = materialize_lookup(
            assignments_df.groupBy(_BUCKET_KEYS)
            .count()
            .where((F.col("count") > max_bucket_size) & is_splittable)
        )
        final_assignment_dfs.append(
            assignments_df.join(oversized_df, _BUCKET_KEYS, "left_anti")
        )
        members_df = (
            assignments_df.join(oversized_df, _BUCKET_KEYS, "left_semi")
            .selectExpr("fingerprint", "free AS ring")
            .distinct()
        )
        rings = [row.free for row in oversized_df.select("free").distinct().collect()]

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_SLICE
            ):
                yield pa.record_batch(
                    _to_star_edges(*_find_close_pairs(batch[row_slice], chains)),
                    names=["source", "target"],
                )

    configure_workers()
    buckets_df = (
        union_all(final_assignment_dfs)
        .groupBy(_BUCKET_KEYS)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return buckets_df.where(F.size("members") > 1).mapInArrow(
        generate_edges, "source long, target long"
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _assign_buckets(
    members_df: DataFrame, rings: list[int], chains: Chains
) -> DataFrame:
    """Return one row per member and start segment, with the bucket's ``free`` bitmask and ``agreed`` key bits."""
    free_bits = F.create_map(
        *chain(
            *[
                (
                    _long_literal(ring),
                    F.array(*map(_long_literal, chains.free_bits(ring))),
                )
                for ring in rings
            ]
        )
    )
    assignments_df = members_df.select(
        "fingerprint",
        "ring",
        F.posexplode(free_bits[F.col("ring")]).alias("start", "free"),
    )
    return assignments_df.withColumn("agreed", F.expr("fingerprint & ~free"))


def _find_close_pairs(
    buckets: pa.RecordBatch, chains: Chains
) -> tuple[np.ndarray, np.ndarray]:
    """Find matching pairs by comparing bucket members 1, 2, ... positions apart, vectorised across buckets."""
    members = buckets["members"].flatten().to_numpy()
    offsets = list_offsets(buckets["members"])
    layouts, bucket_to_layout = np.unique(
        np.column_stack([buckets["ring"], buckets["start"]]),
        axis=0,
        return_inverse=True,
    )
    masks = np.array([chains.masks(*layout) for layout in layouts.tolist()])[
        bucket_to_layout[offsets_to_parent_indices(offsets)]
    ]
    # The bucket key already enforces the zero-budget chains. The last filter, on the whole ring, is the Hamming check.
    chain_filters = [
        (np.ascontiguousarray(masks[:, i]), budget)
        for i, budget in enumerate(chains.budgets)
        if budget
    ]

    active_indices = np.arange(len(members))
    n_remaining = offsets[1:][offsets_to_parent_indices(offsets)] - np.arange(
        len(members)
    )
    sources, targets = [members[:0]], [members[:0]]
    for step in count(1):
        candidates = active_indices = active_indices[n_remaining[active_indices] > step]
        if not len(active_indices):
            return np.concatenate(sources), np.concatenate(targets)
        diff_bits = members[candidates] ^ members[candidates + step]
        for mask, budget in chain_filters:
            within_budget = (
                np.bitwise_count((diff_bits & mask[candidates]).view(np.uint64))
                <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        sources.append(members[candidates])
        targets.append(members[candidates + step])


def _to_star_edges(sources: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Replace the edges of each connected component with one from every other node to its minimum node."""
    nodes, endpoints = np.unique(np.stack([sources, targets]), return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return [nodes[is_child], nodes[roots[is_child]]]
