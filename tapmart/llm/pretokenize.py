r"""Regex-free pre-tokenization: splits text into the pieces that byte-level BPE encodes independently.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point is assigned a class that also encodes the pattern's lookahead, and each class maps to a
transition function of a small finite automaton. Function composition is associative, so a prefix scan computes
the state at every character in a few array operations (Hillis and Steele, "Data Parallel Algorithms", 1986).
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapmart.llm.batches import (
    to_binary_array,
    to_list_array,
    get_offsets_and_bytes,
    list_offsets,
)
from tapmart.llm.characters import CodePointBatch

# Character classes. Whitespace directly before non-whitespace is LEADING_SPACE if it is U+0020, which belongs to
# the next piece, and LONE_BLANK otherwise. The last two are apostrophes that start a one- or two-letter contraction.
_CLASSES = (
    LETTER,
    NUMBER,
    OTHER,
    BLANK,
    LEADING_SPACE,
    LONE_BLANK,
    APOSTROPHE_1,
    APOSTROPHE_2,
) = range(8)
# Automaton states. The first four are inside a run of the same-numbered class; the last two are inside a contraction.
_STATES = (
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_SPACE,
    BETWEEN,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)

# The pattern's contraction suffixes, and the code points with Unicode's White_Space property.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Bytes per token id, and Python's memory overhead per cache entry.
_ID_BYTES, _ENTRY_BYTES = 4, 128


def split_pieces(texts: pa.Array) -> pa.ListArray:
    """Split each text into pieces, returned as slices of its UTF-8 bytes."""
    characters = CodePointBatch(texts)
    automaton = _build_automaton()
    classes = _classify_characters(characters)
    text_starts = characters.bounds[:-1][np.diff(characters.bounds) > 0]

    functions = automaton.of_class.take(classes)
    functions[text_starts] = automaton.compose[BETWEEN, functions[text_starts]]
    stride = 1
    # Stop once every function is constant, since earlier characters can no longer affect the result.
    while functions.max(initial=0) >= len(_STATES):
        functions[stride:] = _lookup_2d(
            automaton.compose, functions[:-stride], functions[stride:]
        )
        stride *= 2

    prev_states = np.roll(functions, 1)
    prev_states[text_starts] = BETWEEN
    piece_starts = np.flatnonzero(
        _lookup_2d(automaton.starts_piece, prev_states, classes)
    )
    return to_list_array(
        np.searchsorted(piece_starts, characters.bounds), characters.cut(piece_starts)
    )


class PieceCache:
    """Encodes texts piece by piece, calling ``encode_pieces`` only for distinct pieces that are not cached.

    The cache is cleared once it uses about ``max_bytes`` of memory. Results never depend on its contents.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.BinaryArray], pa.ListArray],
        max_bytes: int = 64 << 20,
    ):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._packed_ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._bytes > self._max_bytes:
            self._packed_ids, self._bytes = {}, 0
        pieces = split_pieces(texts)
        dict_encoded = pieces.flatten().dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(list(map(self._packed_ids.get, distinct_pieces)), pa.binary())
        if packed.null_count:
            is_miss = packed.is_null()
            packed = pc.replace_with_mask(
                packed, is_miss, self._learn(dict_encoded.dictionary.filter(is_miss))
            )
        offsets, data = get_offsets_and_bytes(packed.take(dict_encoded.indices))
        return to_list_array(
            offsets[list_offsets(pieces)] // _ID_BYTES, data.view(np.int32)
        )

    def _learn(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        ids = self._encode_pieces(pieces)
        packed = to_binary_array(
            list_offsets(ids) * _ID_BYTES, ids.flatten().to_numpy().astype(np.int32)
        )
        self._packed_ids.update(
            zip(
                *(arr.to_numpy(zero_copy_only=False) for arr in (pieces, packed)),
                strict=True,
            )
        )
        self._bytes += pieces.nbytes + packed.nbytes + len(pieces) * _ENTRY_BYTES
        return packed


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of this class, and whether the character starts a piece."""
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (APOSTROPHE_1, APOSTROPHE_2):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_TO_GO if char_class == APOSTROPHE_1 else TWO_TO_GO), True
    if char_class in (LEADING_SPACE, LONE_BLANK):
        return (AFTER_SPACE if char_class == LEADING_SPACE else BETWEEN), True
    return char_class, state not in (char_class, AFTER_SPACE)


class _Automaton(NamedTuple):
    """Transition functions by id. Constant functions come first, so a state id is also a function id."""

    of_class: np.ndarray
    compose: np.ndarray
    starts_piece: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    steps = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + steps)
    )
    while new_functions := {
        compose(function, step) for function in functions for step in steps
    }.difference(functions):
        functions += sorted(new_functions)
    return _Automaton(
        np.array([functions.index(step) for step in steps], np.uint8),
        np.array(
            [
                [functions.index(compose(first, second)) for second in functions]
                for first in functions
            ],
            np.uint8,
        ),
        np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        ),
    )


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``table[rows, columns]`` using a flat index, which is several times faster in NumPy."""
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


def _classify_characters(characters: CodePointBatch) -> np.ndarray:
    code_points = characters.points
    offsets = characters.bounds
    classes = _build_class_table().take(code_points)

    is_blank = np.append(classes == BLANK, True)
    is_blank_or_boundary = is_blank.copy()
    is_blank_or_boundary[offsets] = True
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank_or_boundary[1:])
    classes[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), LEADING_SPACE, LONE_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes - 1
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(contraction)]
        for distance, letter in enumerate(contraction, 1):
            matches = matches[code_points[matches + distance] == ord(letter)]
        classes[matches] = APOSTROPHE_1 if len(contraction) == 1 else APOSTROPHE_2
    return classes


@cache
def _build_class_table() -> np.ndarray:
    """Map each code point to its class. Arrow's Unicode tables, unlike Python's, are as recent as tokenizers' own."""
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, sys.maxunicode + 1)]
    )
    all_chars_text = pa.array([code_points.astype("<u4").tobytes().decode("utf-32-le")])
    characters = (
        CodePointBatch(all_chars_text)
        .cut(np.arange(len(code_points)))
        .view(pa.string())
    )
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[code_points[np.flatnonzero(pc.utf8_is_alpha(characters))]] = LETTER
    table[code_points[np.flatnonzero(pc.utf8_is_numeric(characters))]] = NUMBER
    table[list(_WHITE_SPACE)] = BLANK
    return table
