"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

An array counts the open windows (bins) at each fill level. Each document is placed at the level that
minimises the sum of squared counts, which keeps gaps of nearly every size available (Csirik et al., "On the
Sum-of-Squares Algorithm for Bin Packing", 2006). The algorithm is online, so each task packs its own
partition while tokenising it and no shuffle is needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapmart.llm.batches import (
    SLICE_BYTES,
    configure_workers,
    iter_with_memory_release,
    slice_by_size,
)
from tapmart.llm.expressions import empty_if_null
from tapmart.llm.tokenizing import load_tokenizer

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "tokens": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_TOKEN_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous span of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 1024,
    separator_id: int = 0,
    max_gap: int = 4,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenise each ``text`` with a ``tokenizers`` file, append ``separator_id`` and pack the tokens into sequences.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, the document ``pieces`` it contains,
    and ``tokens`` as little-endian 32-bit integers. Tokens are padded to ``capacity`` with the separator unless
    their count is a power of two. Null text is treated as empty, and rows are not deduplicated.
    Each partition is sorted first, so packing is deterministic across task retries.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in iter_with_memory_release(batches):
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                encoded = load_tokenizer(tokenizer_json).encode(
                    batch["text"][row_slice].cast(pa.string())
                )
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoded, strict=True
                ):
                    yield Piece(
                        doc_id,
                        len(ids) + 1,
                        0,
                        np.append(ids, separator_id).astype(_TOKEN_DTYPE),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        windows = fill_windows(
            tokenize_batches(chain([first_batch], batches)), capacity, max_gap, max_open
        )
        numbered_windows = enumerate(windows, first_batch["partition"][0].as_py() << 32)
        sequences = (
            _sequence(sequence_id, window, capacity, separator_id)
            for sequence_id, window in numbered_windows
        )
        while rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    configure_workers()
    texts_df = documents_df.select(
        "doc_id", F.make_valid_utf8(empty_if_null("text")).alias("text")
    )
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def list_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets, ``tokens`` and ``ids_crc32`` checksum."""

    def with_tokens(piece: Column) -> Column:
        bytes_per_token = _TOKEN_DTYPE.itemsize
        return piece.withField(
            "tokens",
            F.substring(
                "tokens",
                piece["offset"] * bytes_per_token + 1,
                piece["length"] * bytes_per_token,
            ),
        )

    pieces_df = sequences_df.select(
        "sequence_id", F.inline(F.transform("pieces", with_tokens))
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def fill_windows(
    documents: Iterable[Piece], capacity: int, max_gap: int, max_open: int
) -> Iterator[Window]:
    """Pack a stream of documents into windows, first splitting full windows off any that exceed ``capacity``.

    All open windows are flushed at the end of the stream and whenever their count reaches ``max_open``. Short
    documents are split only during a flush, to fill windows with more than ``max_gap`` tokens of free space.
    """
    open_windows = WindowsByFillLevel(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            full_piece, piece = piece.split(capacity)
            yield [full_piece]
        # Copy the slice so that a buffered final piece does not keep the whole document's array in memory.
        yield from open_windows.place(piece._replace(ids=piece.ids.copy()))
        if open_windows.n_open >= max_open:
            yield from _fill_gaps(open_windows.fullest_first(), capacity, max_gap)
            open_windows = WindowsByFillLevel(capacity)
    yield from _fill_gaps(open_windows.fullest_first(), capacity, max_gap)


class WindowsByFillLevel:
    """Open windows indexed by fill level. ``counts`` stays zero for empty and full windows, which add no cost."""

    def __init__(self, capacity: int):
        self.capacity, self.n_open = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimises the sum of squares.

        Level 0 means a new window. Ties go to the highest level.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * self.counts[size:] + 1
        source_delta[0] = target_delta[-1] = 0
        return self.capacity - size - int((source_delta + target_delta)[::-1].argmin())

    def place(self, piece: Piece) -> list[Window]:
        """Add a piece at its best fill level. Return ``[window]`` if that fills the window, otherwise ``[]``."""
        level = self.best_level(len(piece.ids))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        if level == self.capacity:
            return [window]
        self._windows[level].append(window)
        self.counts[level] += 1
        self.n_open += 1
        return []

    def fullest_first(self) -> deque[Window]:
        """Return all open windows in descending order of fill level."""
        return deque(chain.from_iterable(reversed(self._windows)))

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()


def _fill_gaps(windows: deque[Window], capacity: int, max_gap: int) -> Iterator[Window]:
    """Fill gaps in the windows at the front of the queue with pieces split from those at the back."""
    while windows:
        window = windows.popleft()
        gap = capacity - sum(len(piece.ids) for piece in window)
        while windows and gap > max_gap:
            moved_piece, remainder = windows[-1].pop().split(gap)
            window.append(moved_piece)
            gap -= len(moved_piece.ids)
            if len(remainder.ids):
                windows[-1].append(remainder)
            elif not windows[-1]:
                windows.pop()
        yield window


def _sequence(sequence_id: int, window: Window, capacity: int, padding_id: int) -> dict:
    tokens = np.full(capacity, padding_id, _TOKEN_DTYPE)
    pieces = []
    n_tokens = 0
    for doc_id, doc_tokens, start, ids in window:
        tokens[n_tokens : n_tokens + len(ids)] = ids
        pieces.append((doc_id, start, len(ids), doc_tokens, n_tokens))
        n_tokens += len(ids)
    output_tokens = tokens[:n_tokens] if n_tokens.bit_count() == 1 else tokens
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "tokens": output_tokens.tobytes(),
        "pieces": pieces,
    }
