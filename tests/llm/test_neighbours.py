"""Test nearest neighbour search against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapmart.llm.jobs import projected_neighbours
from tapmart.llm.kdtree import KdTree, find_leaves
from tapmart.llm.neighbours import (
    chi_square_quantile,
    measure_recall,
    find_nearest_neighbours,
    search_shards,
)
from tapmart.llm.vector_index import build_index
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, settings


def validate_and_compute_recall(result_df, rows, k):
    """Assert that ranks and scores are exact, then return recall@k."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    actual, hits = collect_rows(result_df), []
    for query_id, query in zip(ids, vectors, strict=True):
        if query_id % 20 == 0:
            scores = {
                vec_id: score
                for vec_id, score in zip(ids, vectors @ query, strict=True)
                if vec_id != query_id
            }
            ranks, neighbours, actual_scores = zip(
                *[row[1:] for row in actual if row[0] == query_id], strict=True
            )
            assert ranks == tuple(range(1, k + 1)) and list(actual_scores) == sorted(
                actual_scores, reverse=True
            )
            assert actual_scores == pytest.approx(
                [scores[vec_id] for vec_id in neighbours], rel=1e-12
            )
            hits += [
                vec_id in neighbours for vec_id in sorted(scores, key=scores.get)[-k:]
            ]
    return np.mean(hits)


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.5, 2), (0.99, 8), (0.05, 30))
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 20.090, 18.493], abs=1e-3)


@pytest.mark.parametrize("n_points", [1, 7, 1000])
def test_kdtree_yields_each_point_within_radius_once_starting_at_nearest_leaf(n_points):
    points = np.random.default_rng(0).normal(size=(n_points, 3))
    tree = KdTree(points, leaf_size=6)
    centres = points[[0, -1, 0]]
    radii = np.array([0.5, 2.0, np.inf])
    batches = tree.outward(centres, lambda: radii)
    pairs = [
        (queries[i], rows[j])
        for queries, rows, in_radius in batches
        for i, j in np.argwhere(in_radius)
    ]
    assert np.array_equal(
        sorted(pairs),
        np.argwhere(((centres[:, None] - points) ** 2).sum(axis=2) <= radii[:, None]),
    )
    assert 0 in [row for centre, row in pairs if centre == 2][:6]
    assert all(
        (find_leaves(points[leaf], tree.splits) == leaf_id).all()
        for leaf_id, leaf in enumerate(tree.leaves)
    )


def test_recall_on_sample(spark, sample):
    rows = read_rows(sample, "embeddings", "vec_id", "embedding")
    assert (
        validate_and_compute_recall(projected_neighbours(spark, sample), rows, 20)
        > 0.95
    )


def test_lower_confidence_reduces_recall_and_measured_recall_matches(spark, sample):
    rows = read_rows(sample, "embeddings", "vec_id", "embedding")
    embeddings_df = table(spark, "embeddings", rows)
    index = build_index(embeddings_df)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    recall = validate_and_compute_recall(
        find_nearest_neighbours(index, queries_df, confidence=0.5), rows, 20
    )
    assert 0.5 < recall < 0.9 and measure_recall(
        index, queries_df, confidence=0.5
    ) == pytest.approx(recall)


def test_search_prunes_shards_and_rows_for_clustered_vectors_with_mixed_norms(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 32))
    vectors = centres[rng.integers(30, size=3000)] + 0.15 * rng.normal(size=(3000, 32))
    vectors *= rng.uniform(0.9, 1, (3000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = table(spark, "embeddings", rows)
    index = build_index(embeddings_df, shard_rows=60, sample_size=1500)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert index.rows.count() == 3000
    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(index, queries_df, k=10, block_queries=16), rows, 10
        )
        > 0.95
    )
    n_probes, n_verified = (
        search_shards(index, queries_df, 10, 0.98, 1024)
        .agg(F.count("*"), F.sum("verified"))
        .first()
    )
    assert (
        n_probes < 0.6 * 150 * index.cells.offsets[-1] and n_verified < 0.2 * 150 * 3000
    )


def test_recall_holds_when_norms_differ_by_orders_of_magnitude(spark):
    rng = np.random.default_rng(4)
    rows = list(
        enumerate(
            (rng.normal(size=(2000, 24)) * rng.lognormal(0, 2, (2000, 1))).tolist()
        )
    )
    embeddings_df = table(spark, "embeddings", rows)
    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(
                build_index(embeddings_df), embeddings_df.where("vec_id % 20 = 0")
            ),
            rows,
            20,
        )
        > 0.95
    )


def test_duplicate_vectors_are_split_across_shards_and_ties_break_by_lowest_id(spark):
    random_vectors = np.random.default_rng(2).uniform(-1, 1, size=(300, 5)).tolist()
    embeddings_df = table(
        spark,
        "embeddings",
        [(n, [3.1] * 5 if n % 2 else random_vectors[n // 2]) for n in range(600)],
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        index = build_index(embeddings_df, shard_rows=50)
        actual = collect_rows(
            find_nearest_neighbours(index, embeddings_df.where("vec_id = 3"), k=4),
            "rank",
            "vec_id",
        )
    assert actual == [(1, 1), (2, 5), (3, 7), (4, 9)]
    assert index.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 100


def test_queries_over_many_duplicates_score_only_top_k_candidates(spark):
    embeddings_df = table(
        spark, "embeddings", [(n, [0.3, -1.7, 2.0]) for n in range(2500)]
    )
    index = build_index(embeddings_df)
    expected = [
        (n, vec_id)
        for n in range(2500)
        for vec_id in [vec_id for vec_id in range(4) if vec_id != n][:3]
    ]
    assert (
        collect_rows(
            find_nearest_neighbours(index, embeddings_df, k=3), "query_id", "vec_id"
        )
        == expected
    )
    assert (
        search_shards(index, embeddings_df, 3, 0.98, 4096)
        .agg(F.max("verified"))
        .first()[0]
        == 4
    )


@pytest.mark.parametrize(
    ("kind", "one", "other"),
    [("double", 1 + 2**-40, 1 + 2**-41), ("float", 2.0**100, 2.0**99)],
)
def test_scores_have_double_precision_and_range_regardless_of_input_type(
    spark, kind, one, other
):
    embeddings_df = make_df(
        spark,
        f"vec_id int, embedding array<{kind}>",
        [(0, [one]), (1, [other]), (2, [one])],
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.where("vec_id = 0")
    )
    assert collect_rows(neighbours_df) == [(0, 1, 2, one * one), (0, 2, 1, one * other)]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-4.0]),
        (1, [-4.0]),
        (2, [0.5, 1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(
            spark,
            "embeddings",
            rows + [(20 * n, v) for n, v in enumerate(invalid_vectors, 1)],
        )
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.where("vec_id % 20 = 0")
    )
    assert collect_rows(neighbours_df) == [(0, 1, 2, 2.5), (0, 2, 1, -4.0)]
    assert find_nearest_neighbours(
        build_index(embeddings_df.limit(0)), embeddings_df
    ).isEmpty()
