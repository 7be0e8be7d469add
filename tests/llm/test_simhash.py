"""Tests for SimHash fingerprints, edges and near-duplicate groups against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tapmart.llm.jobs import simhash_groups
from tapmart.llm.pigeonring import Chains, find_hamming_edges
from tapmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    document,
    make_edge_case_documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import make_df, sort_rows, collect_rows, settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_every_difference_within_max_distance_meets_chain_budgets_for_some_start(
    max_distance,
):
    chains = Chains(max_distance)
    differences = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(64), max_distance)
        ],
        np.uint64,
    )
    masks = np.array(
        [chains.masks(-1, start) for start in range(len(chains.budgets))]
    ).view(np.uint64)
    assert (
        (np.bitwise_count(differences[:, None, None] & masks) <= chains.budgets)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 1024), (2, 1024), (2, 24), (3, 100)]
)
def test_connected_components_match_brute_force_even_with_split_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_bucket)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    scattered = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(600)
    ]
    skewed = [centres[2] ^ rng.getrandbits(14) << 50 for _ in range(200)]
    fingerprints = (
        np.unique(np.array(scattered + skewed, np.uint64)).view(np.int64).tolist()
    )
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints, strict=True))
    edges = collect_rows(find_hamming_edges(fingerprints_df, max_distance, max_bucket))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_groups_match_brute_force(spark, sample, tmp_path, tables):
    words = prose(7, sentences=60).split(" ")
    near_duplicates = [document(n, " ".join(words[n:])) for n in range(40)]
    data_dir = (
        sample
        if tables == "sample"
        else write_tables(
            tmp_path, documents=make_edge_case_documents() + near_duplicates
        )
    )
    documents = [
        (n, reference_simhash(text))
        for n, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    fingerprints = {fingerprint for _, fingerprint in documents}
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 2))
    assert tables == "sample" or max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint):
        return min(
            (
                n
                for n, other in documents
                if other in components[fingerprint] and n is not None
            ),
            default=None,
        )

    expected = sort_rows(
        (n, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for n, fingerprint in documents
    )
    assert collect_rows(simhash_groups(spark, data_dir)) == expected


def test_deduplication_keeps_one_row_per_group_with_broadcast_disabled(spark):
    expected_rows = [
        document(1, prose(1)),
        document(2, None),
        document(3, prose(3)),
        document(None, prose(4)),
    ]
    duplicates = [document(n, prose(1).upper()) for n in range(10, 200)]
    edge_cases = [
        document(None, prose(1)),
        document(4, " "),
        document(3, prose(3)),
        document(3, prose(3), source="b"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, "documents", duplicates + expected_rows + edge_cases)
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        deduplicated_rows = collect_rows(
            drop_near_duplicates(documents_df, find_near_duplicate_groups(documents_df))
        )
    assert deduplicated_rows == collect_rows(
        with_conflicting_columns(table(spark, "documents", expected_rows))
    )
