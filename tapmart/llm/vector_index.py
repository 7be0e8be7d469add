"""Maximum inner-product search index: Gaussian random projections of all vectors, partitioned by a kd-tree.

Vectors are scaled by the maximum norm and mapped onto the unit sphere with an extra coordinate, after
which a larger inner product means a smaller distance (Neyshabur and Srebro, 2015). The Gaussian distribution
is 2-stable: the projected squared distance is the original squared distance times a chi-square variable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.llm.batches import (
    to_list_array,
    list_offsets,
    map_arrow_arrays,
    offsets_to_parent_indices,
    to_offsets,
)
from tapmart.llm.kdtree import KdTree, squared_box_distances, find_leaves
from tapmart.operators.sizing import materialize_lookup
from tapmart.sources.scratch import materialize

_MIN_SAMPLE_PER_CELL = 16


@dataclass(frozen=True)
class Projection:
    """Projects queries and stored vectors (norm at most ``max_norm``) to one coordinate per ``matrix`` column."""

    matrix: np.ndarray
    max_norm: float

    @classmethod
    def drawn(
        cls, input_dim: int, output_dim: int, max_norm: float, seed: int
    ) -> Projection:
        """Create a random projection for vectors with ``input_dim`` components."""
        matrix = np.random.default_rng(seed).standard_normal(
            (input_dim + 1, output_dim)
        )
        # When norms vary widely, the extra coordinate contributes to every distance. Rescale its row to the
        # expected norm, as an outlier draw would make all searches terminate too early.
        matrix[-1] *= np.sqrt(output_dim) / np.linalg.norm(matrix[-1])
        return cls(matrix, max_norm)

    def as_matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Stack vectors as rows, zero-padded or truncated to the stored dimension, which preserves inner products."""
        offsets = list_offsets(vectors)
        input_dim = len(self.matrix) - 1
        row_idx = offsets_to_parent_indices(offsets)
        col_idx = np.arange(len(row_idx)) - offsets[row_idx]
        dense = np.zeros((len(vectors), input_dim))
        in_bounds = col_idx < input_dim
        dense[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
            in_bounds
        ]
        return dense

    def of_stored(self, vectors: np.ndarray) -> np.ndarray:
        """Project a matrix of stored vectors, one per row."""
        scaled = vectors / self.max_norm
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )
            @ self.matrix
        )

    def of_query(self, query: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the projected query and an upper bound on its score.

        A score ``s`` corresponds to a squared distance of ``2 - 2 s / bound`` on the unit sphere.
        """
        norm = np.linalg.norm(query) or 1.0
        return query / norm @ self.matrix[:-1], norm * self.max_norm


@dataclass(frozen=True)
class Cells:
    """Bounding boxes of the top-level kd-tree's non-empty leaves; the shards of cell ``i`` start at ``offsets[i]``."""

    low: np.ndarray
    high: np.ndarray
    offsets: np.ndarray

    def nearest_shard(self, point: np.ndarray) -> int | None:
        """Return the first shard of the nearest cell, or None if the index is empty."""
        return (
            self.offsets[squared_box_distances(point, self.low, self.high).argmin()]
            if len(self.low)
            else None
        )

    def shards_within(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the shards of all cells whose bounding box is within the search radius of ``point``."""
        within_radius = (
            squared_box_distances(point, self.low, self.high) <= squared_radius
        )
        return np.flatnonzero(np.repeat(within_radius, np.diff(self.offsets)))


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors as ``vec_id``, ``vector`` and ``shard``, with the metadata for routing queries to shards."""

    rows: DataFrame
    projection: Projection
    cells: Cells


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``.

    Floats are not upcast until a task computes with them; other numeric types are cast to double. Duplicate
    ids are resolved by keeping the greatest vector, and only their vectors are shuffled.
    """
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    duplicate_ids = materialize_lookup(
        vectors.groupBy("vec_id").count().where("count > 1").select("vec_id")
    )

    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    deduplicated = (
        valid_vectors.join(duplicate_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.max("vector"))
    )
    return valid_vectors.join(duplicate_ids, "vec_id", "left_anti").union(deduplicated)


def build_index(
    embeddings: DataFrame,
    dimensions: int = 8,
    shard_rows: int = 16_384,
    sample_size: int = 131_072,
    seed: int = 0,
) -> VectorIndex:
    """Project valid vectors to ``dimensions`` coordinates and assign them to shards of up to about ``shard_rows``.

    The top-level kd-tree is fitted to a sample of about ``sample_size`` points, which also limits the number
    of cells. A cell that exceeds the shard size, such as one full of duplicates, is hash-partitioned by id.
    ``embeddings`` is scanned several times, so it should be materialized.
    """
    vectors = get_valid_vectors(embeddings)
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2), F.sqrt)
    n_rows, input_dim, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    projection = Projection.drawn(input_dim or 0, dimensions, max_norm or 1, seed)

    def project_batch(batch: pa.Array) -> np.ndarray:
        return projection.of_stored(projection.as_matrix(batch))

    def to_arrow(points: np.ndarray) -> pa.Array:
        return to_list_array(np.arange(len(points) + 1) * dimensions, points.ravel())

    sampled_vectors = vectors.where(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, 1))) < sample_size
    )
    point = map_arrow_arrays(
        "vector", lambda batch: to_arrow(project_batch(batch)), "array<double>"
    )
    sample = (
        sampled_vectors.select("vec_id", point.alias("point"))
        .toArrow()
        .sort_by("vec_id")
    )
    sample = _to_coordinate_matrix(sample["point"], dimensions)
    cell_size = max(shard_rows * len(sample) // max(n_rows, 1), _MIN_SAMPLE_PER_CELL)
    splits = KdTree(sample, cell_size).splits if len(sample) else []

    def assign_cells(batch: pa.Array) -> pa.Array:
        points = project_batch(batch)
        return pa.StructArray.from_arrays(
            [to_arrow(points), find_leaves(points, splits)], ["point", "cell"]
        )

    with_cells = vectors.withColumn(
        "place",
        map_arrow_arrays(
            "vector", assign_cells, "struct<point array<double>, cell int>"
        ),
    )
    return _assign_shards(
        materialize(with_cells.select("vec_id", "vector", "place.*")),
        projection,
        shard_rows,
    )


def _assign_shards(
    vectors: DataFrame, projection: Projection, shard_rows: int
) -> VectorIndex:
    """Compute each cell's bounding box and shard count, and assign a shard id to every vector."""
    dimensions = projection.matrix.shape[1]
    low, high = (
        F.array(*[agg_fn(F.col("point")[axis]) for axis in range(dimensions)])
        for agg_fn in (F.min, F.max)
    )
    n_shards = F.ceil(F.count("*") / shard_rows).alias("n_shards")
    cells = (
        vectors.groupBy("cell")
        .agg(n_shards, low.alias("low"), high.alias("high"))
        .toArrow()
        .sort_by("cell")
    )
    offsets = to_offsets(cells["n_shards"].to_numpy())

    shard_ranges = cells.select(["cell", "n_shards"]).append_column(
        "first_shard", [offsets[:-1]]
    )
    shard = F.col("first_shard") + F.pmod(F.hash("vec_id"), F.col("n_shards"))
    rows = vectors.join(
        F.broadcast(vectors.sparkSession.createDataFrame(shard_ranges)), "cell"
    )
    boxes = Cells(
        _to_coordinate_matrix(cells["low"], dimensions),
        _to_coordinate_matrix(cells["high"], dimensions),
        offsets,
    )
    return VectorIndex(
        rows.select("vec_id", "vector", shard.alias("shard")), projection, boxes
    )


def _to_coordinate_matrix(points: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return points.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
