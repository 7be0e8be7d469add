"""Test bin packing against a brute-force search of fill levels, and packed sequences against reference token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapmart.llm.jobs import TOKENIZER, sum_of_squares_packing
from tapmart.llm.packing import (
    WindowsByFillLevel,
    Piece,
    fill_windows,
    list_pieces,
    pack_documents,
)
from tapmart.llm.tables import get_tokenizer_path
from tests.llm.support import (
    document,
    make_edge_case_documents,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def validate_and_compute_fill_ratio(pieces_df, texts, capacity):
    """Assert that sequences have no gaps and cover every token exactly once, then return the mean fill ratio."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    encoded = [
        (
            n,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
            ),
        )
        for n, text in texts
    ]
    ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    fill_levels = defaultdict(int)
    coverage = Counter()
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == fill_levels[piece.sequence_id] and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id, piece.doc_tokens][piece.start :][: piece.length]
        )
        fill_levels[piece.sequence_id] += piece.length
        coverage.update(
            (piece.doc_id, piece.doc_tokens, piece.start + i)
            for i in range(piece.length)
        )
    assert coverage == Counter(
        (doc_id, len(ids), i) for doc_id, ids in encoded for i in range(len(ids))
    )
    assert max(fill_levels.values()) <= capacity
    return np.mean(list(fill_levels.values())) / capacity


def test_best_level_minimises_sum_of_squares():
    levels = WindowsByFillLevel(30)

    def compute_placement_cost(level, size):
        counts = levels.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum(), -level

    for piece in make_pieces(random.Random(0).choices(range(1, 31), k=500)):
        size = piece.doc_tokens
        candidate_levels = [
            level for level in range(31 - size) if level == 0 or levels.counts[level]
        ]
        assert levels.best_level(size) == min(
            candidate_levels, key=lambda level: compute_placement_cost(level, size)
        )
        levels.place(piece)
    assert levels.n_open == levels.counts.sum() == len(levels.fullest_first())


def test_sum_of_squares_heuristic_packs_tightly_without_splitting():
    sizes = random.Random(1).choices(range(5, 70), k=5000)
    windows = list(
        fill_windows(make_pieces(sizes), capacity=100, max_gap=100, max_open=5000)
    )
    assert sum(map(len, windows)) == len(sizes) and sum(sizes) / len(windows) > 98


def test_incompatible_sizes_are_split_and_open_windows_stay_bounded():
    pending = iter(make_pieces([60] * 1000))
    windows = fill_windows(pending, capacity=100, max_gap=0, max_open=50)
    first_window = next(windows)
    assert pending.__length_hint__() == 950
    assert [
        sum(len(piece.ids) for piece in window) for window in (first_window, *windows)
    ] == [100] * 600


def test_sample_is_packed_losslessly_with_little_padding_and_no_shuffle(spark, sample):
    pieces_df = sum_of_squares_packing(spark, sample)
    assert (
        validate_and_compute_fill_ratio(
            pieces_df, read_rows(sample, "documents", "doc_id", "text"), 1024
        )
        > 0.99
    )
    assert "Exchange" not in get_physical_plan(pieces_df)


@pytest.mark.parametrize("partitions", [1, 30])
def test_edge_cases_are_packed_losslessly_with_unique_sequence_ids_after_coalesce(
    spark, partitions
):
    documents_df = with_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    ).repartition(partitions)
    pieces_df = list_pieces(
        pack_documents(documents_df, get_tokenizer_path(TOKENIZER), capacity=256)
    ).coalesce(1)
    assert (
        validate_and_compute_fill_ratio(
            pieces_df, [row[:2] for row in make_edge_case_documents()], 256
        )
        > 0.9
    )


def test_packing_is_independent_of_row_order(spark):
    input_dfs = (
        table(spark, "documents", make_edge_case_documents()[::step]).coalesce(1)
        for step in (1, -1)
    )
    forward, backward = (
        collect_rows(list_pieces(pack_documents(df, get_tokenizer_path(TOKENIZER))))
        for df in input_dfs
    )
    assert forward == backward


@pytest.mark.parametrize(
    ("text", "ids"), [("a b c", [64, 275, 269, 0]), ("a b", [64, 275, *[0] * 14])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, ids):
    documents_df = table(spark, "documents", [document(1, text)])
    (sequence,) = pack_documents(
        documents_df, get_tokenizer_path(TOKENIZER), capacity=16
    ).collect()
    assert np.frombuffer(sequence.tokens, "<u4").tolist() == ids
