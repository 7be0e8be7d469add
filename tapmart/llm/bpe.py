"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file. Requires no shuffle.

Texts are split into pieces by ``pretokenize``. Within a piece, the adjacent pair that forms the lowest-ranked
token is merged, leftmost first, until no pair is in the vocabulary. Special tokens are not supported: their
strings are encoded as ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapmart.llm.batches import (
    to_binary_array,
    to_list_array,
    get_offsets_and_bytes,
    list_offsets,
    map_arrow_arrays,
    map_texts,
    to_offsets,
)
from tapmart.llm.pretokenize import PieceCache

# The vectorized merge is quadratic in piece length, so longer pieces use a heap.
_SHORT_PIECE_BYTES = 96
# Sentinel ranks: the pair is not in the vocabulary, or one of its tokens has changed.
_NO_RANK, _STALE = np.iinfo(np.int32).max, -1


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder for columns. Embeds the rank file's contents, so executors do not need the file."""

    rank_file: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Read a file with one token per line: its bytes in base64, a space and its rank, which is its id."""
        return cls(Path(path).read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode each text as a struct of token ``ids`` and their starting byte ``offsets``. Null yields no tokens."""
        return map_texts(
            text, self.encode_array, "struct<ids array<int>, offsets array<int>>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may end mid-character. Null and unknown ids are skipped."""
        return map_arrow_arrays(ids, self.decode_array, "binary")

    def encode_array(self, texts: pa.Array) -> pa.StructArray:
        """Encode an Arrow array inside a task. See ``encode``."""
        vocabulary = _load_vocabulary(self.rank_file)
        ids = vocabulary.cache.encode(texts)
        row_offsets = list_offsets(ids)
        token_starts = to_offsets(vocabulary.lengths.take(ids.flatten().to_numpy()))
        byte_offsets = (
            token_starts[:-1]
            - np.repeat(token_starts[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [ids, to_list_array(row_offsets, byte_offsets)], ["ids", "offsets"]
        )

    def decode_array(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode an Arrow array inside a task. See ``decode``."""
        tokens = _load_vocabulary(self.rank_file).tokens
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_starts, data = get_offsets_and_bytes(
            tokens.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < len(tokens)),
                    flat_ids,
                    len(tokens) - 1,
                )
            )
        )
        return to_binary_array(token_starts[list_offsets(ids)], data)


def token_span(
    text: Column, offsets: Column, start_token: Column | int, n_tokens: Column | int
) -> Column:
    """Extract the bytes of ``n_tokens`` tokens from index ``start_token`` using ``offsets``, without a vocabulary."""
    start, end = (
        F.coalesce(F.get(offsets, index), F.octet_length(text))
        for index in (start_token, start_token + n_tokens)
    )
    return F.substring(text.cast("binary"), start + 1, end - start)


class _Vocabulary:
    """Lookup tables built from a rank file, with a per-worker cache of encoded pieces."""

    def __init__(self, rank_file: bytes):
        entries = (line.split(b" ") for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        # Unknown ids map to an extra empty entry after the last rank.
        self.tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)]
        )
        self.lengths = pc.binary_length(self.tokens).to_numpy()
        self.cache = PieceCache(self._merge)

        self._byte_ranks = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            self._ranks[token[:split]] << 32 | self._ranks[token[split:]]: rank
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), _NO_RANK])

    def _merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return each piece's token ids. While merging, a token's first byte holds its id and the others hold -1."""
        offsets, data = get_offsets_and_bytes(pieces)
        lengths = np.diff(offsets)
        piece_ranks = np.array(
            [
                self._ranks.get(piece, -1)
                for piece in pieces.to_numpy(zero_copy_only=False)
            ]
        )
        use_vectorized = (piece_ranks < 0) & (lengths <= _SHORT_PIECE_BYTES)
        tokens = np.where(
            np.repeat(use_vectorized, lengths), self._byte_ranks[data], -1
        )
        self._merge_in_step(tokens, lengths[use_vectorized])
        tokens[offsets[:-1][piece_ranks >= 0]] = piece_ranks[piece_ranks >= 0]
        for piece in np.flatnonzero((piece_ranks < 0) & ~use_vectorized):
            tokens[offsets[piece] : offsets[piece + 1]] = self._merge_by_heap(
                pieces[piece].as_py()
            )
        positions = np.flatnonzero(tokens >= 0)
        return to_list_array(
            np.searchsorted(positions, offsets), tokens[positions].astype(np.int32)
        )

    def _merge_in_step(self, tokens: np.ndarray, token_counts: np.ndarray) -> None:
        """Repeatedly merge the lowest-ranked pair of every piece at once, in place. ``token_counts`` is per piece."""

        def get_pair_ranks(indices: np.ndarray) -> np.ndarray:
            return self._pair_ranks[
                self._pairs.get_indexer(
                    tokens[positions[indices]] << 32 | tokens[positions[indices + 1]]
                )
            ]

        positions = np.flatnonzero(tokens >= 0)
        ranks = np.append(get_pair_ranks(np.arange(len(positions) - 1)), _NO_RANK)
        while len(positions):
            ends = np.cumsum(token_counts)
            ranks[ends - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), ends - token_counts
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            tokens[positions[merge_indices]], tokens[positions[merge_indices + 1]] = (
                ranks[merge_indices],
                -1,
            )
            ranks[merge_indices - 1] = ranks[merge_indices] = _STALE
            active_mask = np.repeat(can_merge, token_counts)
            active_mask[merge_indices + 1] = False
            positions, ranks, token_counts = (
                positions.compress(active_mask),
                ranks.compress(active_mask),
                token_counts[can_merge] - 1,
            )
            stale_indices = np.flatnonzero(ranks[:-1] == _STALE)
            ranks[stale_indices] = get_pair_ranks(stale_indices)

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        size = len(piece)
        tokens = self._byte_ranks[list(piece)].tolist()
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < size:
                rank = self._ranks.get(piece[start : token_ends[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start, middle, end = heapq.heappop(heap)
            if (
                tokens[start] >= 0
                and token_ends[start] == middle
                and token_ends[middle] == end
            ):
                tokens[start], tokens[middle] = rank, -1
                token_ends[start], prev_starts[end] = end, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return tokens


@lru_cache(maxsize=2)
def _load_vocabulary(rank_file: bytes) -> _Vocabulary:
    return _Vocabulary(rank_file)
