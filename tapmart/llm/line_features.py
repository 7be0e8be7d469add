"""Language-independent numeric features for lines of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tapmart.llm.batches import offsets_to_parent_indices
from tapmart.llm.characters import CodePointBatch, CharacterClass

FEATURES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "stops",
    "punctuation",
    "symbols",
    "stuttered_words",
    "repeated_phrases",
    "starts_with_capital",
    "ends_with_stop",
)
_COUNTED_CLASSES = (
    CharacterClass.CAPITAL,
    CharacterClass.DIGIT,
    CharacterClass.STOP,
    CharacterClass.PUNCTUATION,
    CharacterClass.SYMBOL,
)
# Smoothing terms for ratio denominators, so that a single full stop does not make a one-word line an outlier.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 10, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts; text ``i`` spans rows ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    # Zero-based line number within the text, counting blank lines.
    numbers: np.ndarray
    # Number of non-whitespace characters in each line.
    lengths: np.ndarray
    # Feature matrix with one row per line and one column per name in FEATURES.
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute the features of each non-blank line."""
    characters = CodePointBatch(texts)
    char_classes = characters.shapes()
    starts, ends, words = characters.runs(char_classes != CharacterClass.SPACE)
    word_offsets = np.searchsorted(starts, characters.bounds)
    word_to_text = offsets_to_parent_indices(word_offsets)

    line_breaks = np.flatnonzero(characters.points == ord("\n"))
    word_to_line = np.searchsorted(line_breaks, starts)
    first_word_indices = np.flatnonzero(
        np.diff(word_to_line + word_to_text, prepend=-1)
    )
    n_words = np.diff(first_word_indices, append=len(starts))
    counts = {
        char_class: np.add.reduceat(
            char_classes == char_class, starts[first_word_indices], dtype=np.int32
        )
        for char_class in _COUNTED_CLASSES
    }
    lengths = np.add.reduceat(ends - starts, first_word_indices)

    is_repeated_word, is_repeated_trigram = _detect_repetition(words, word_to_text)
    columns = [
        np.log(n_words),
        np.log((lengths + _EXTRA_CHARACTERS) / (n_words + _EXTRA_WORDS)),
        *[
            np.sqrt(counts[char_class] / (lengths + _EXTRA_CHARACTERS))
            for char_class in _COUNTED_CLASSES
        ],
        *[
            np.add.reduceat(flags, first_word_indices, dtype=np.int32)
            / (n_words + _EXTRA_WORDS)
            for flags in (is_repeated_word, is_repeated_trigram)
        ],
        char_classes[starts[first_word_indices]] == CharacterClass.CAPITAL,
        char_classes[ends[first_word_indices + n_words - 1] - 1] == CharacterClass.STOP,
    ]
    line_numbers = (
        word_to_line[first_word_indices]
        - np.searchsorted(line_breaks, characters.bounds)[
            word_to_text[first_word_indices]
        ]
    )
    return LineFeatures(
        np.searchsorted(first_word_indices, word_offsets),
        line_numbers,
        lengths,
        np.column_stack(columns).astype(np.float32),
    )


def _detect_repetition(
    words: pa.Array, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of words that repeat the previous word, and words that end a trigram seen earlier in the text."""
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64) + 1

    def lag_codes(offset: int) -> np.ndarray:
        shifted = np.zeros_like(codes)
        shifted[offset:] = codes[:-offset] * (
            word_to_text[offset:] == word_to_text[:-offset]
        )
        return shifted

    previous = lag_codes(1)
    trigram_hashes = (
        (word_to_text.astype(np.uint64) * _HASH_MULTIPLIER + lag_codes(2))
        * _HASH_MULTIPLIER
        + previous
    ) * _HASH_MULTIPLIER + codes
    # Dictionary encoding assigns indices in order of first appearance, so only a new trigram raises the maximum.
    running_max = np.maximum.accumulate(
        pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    )
    return codes == previous, np.diff(running_max, prepend=-1) == 0
