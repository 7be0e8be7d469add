"""Batches of text as flat code point arrays, for vectorized character classification and splitting."""

from __future__ import annotations

import sys
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from tapmart.llm.batches import to_binary_array, get_offsets_and_bytes


class CharacterClass(IntEnum):
    """Character categories. Values up to and including ``DIGIT`` are word characters."""

    CAPITAL = 0
    LETTER = 1
    DIGIT = 2
    STOP = 3
    PUNCTUATION = 4
    SYMBOL = 5
    SPACE = 6


# Sentence terminators, and other punctuation common in prose.
_SENTENCE_TERMINATORS = ".!?…。！？।؟"
_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡，、；：،"
# No script has characters beyond Unicode's first four planes.
_CODE_POINT_LIMIT = 0x40000


class CodePointBatch:
    """The concatenated code points of a batch of texts. Text ``i`` is ``points[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        byte_bounds, self._data = get_offsets_and_bytes(texts)
        self.points = np.frombuffer(str(self._data, "utf-8").encode("utf-32-le"), "<u4")
        self._byte_offsets = np.append(
            np.flatnonzero(self._data & 0xC0 != 0x80), len(self._data)
        )
        self.bounds = np.searchsorted(self._byte_offsets, byte_bounds)

    def shapes(self) -> np.ndarray:
        """Return the ``CharacterClass`` of each character."""
        return _build_character_class_table().take(self.points)

    def cut(self, starts: np.ndarray) -> pa.BinaryArray:
        """Return the bytes between consecutive ascending code point offsets. The last slice extends to the end."""
        return to_binary_array(
            np.append(self._byte_offsets[starts], len(self._data)), self._data
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
        """Return the start, end and bytes of each maximal run where ``mask`` is true. Runs never span texts."""
        continues_run = np.concatenate([[False], mask[:-1] & mask[1:], [False]])[
            : len(mask) + 1
        ]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        runs_and_gaps = self.cut(np.column_stack([starts, ends]).ravel())
        return starts, ends, runs_and_gaps.take(np.arange(0, len(runs_and_gaps), 2))


@cache
def _build_character_class_table() -> np.ndarray:
    categories = np.full(sys.maxunicode + 1, b"Cn")
    categories[:_CODE_POINT_LIMIT] = list(
        map(unicodedata.category, map(chr, range(_CODE_POINT_LIMIT)))
    )
    major_categories = categories.astype("S1")
    table = np.full(len(categories), CharacterClass.SYMBOL, np.uint8)
    table[(major_categories == b"L") | (major_categories == b"M")] = (
        CharacterClass.LETTER
    )
    table[categories == b"Lu"] = CharacterClass.CAPITAL
    table[major_categories == b"N"] = CharacterClass.DIGIT
    table[major_categories == b"Z"] = CharacterClass.SPACE
    for char_class, chars in {
        CharacterClass.SPACE: "\t\n\v\f\r\x85",
        CharacterClass.STOP: _SENTENCE_TERMINATORS,
        CharacterClass.PUNCTUATION: _PUNCTUATION,
    }.items():
        table[list(map(ord, chars))] = char_class
    return table
