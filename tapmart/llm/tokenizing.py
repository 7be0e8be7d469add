"""Encoding batches of texts with a model of the ``tokenizers`` library, inside a task."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapmart.llm.batches import get_offsets_and_bytes, list_offsets
from tapmart.llm.pretokenize import PieceCache

_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Byte-level vocabularies spell a printable Latin-1 byte as itself, and the others, in order, from U+0100 on.
_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, np.arange(256), 0xFF + np.cumsum(~_PRINTABLE)
).astype("<u4")


class CachedTokenizer:
    """Gives the ids that the library gives with ``add_special_tokens=False`` and no truncation.

    A plain byte-level model is shown each distinct piece only once, which is several times faster.
    """

    def __init__(self, specification: str):
        self._tokenizer = Tokenizer.from_str(specification)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parts = json.loads(specification)
        plain = (
            not parts["normalizer"]
            and _PLAIN_BYTE_LEVEL.items() <= (parts["pre_tokenizer"] or {}).items()
        )
        self._cache = PieceCache(self._encode_pieces) if plain else None
        self._added_tokens = "|".join(
            re.escape(token["content"]) for token in parts["added_tokens"]
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. The string of an added token spans pieces, so a text with one is encoded whole."""
        if self._cache is None:
            return list(map(self._encode_whole, texts))
        lists = self._cache.encode(texts)
        encoded = np.split(lists.flatten().to_numpy(), list_offsets(lists)[1:-1])
        if self._added_tokens:
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, self._added_tokens)
            ):
                encoded[row] = self._encode_whole(texts[row])
        return encoded

    def _encode_whole(self, text: pa.Scalar) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.int32
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        bounds, data = get_offsets_and_bytes(pieces)
        spelled = (
            np.insert(_BYTE_TO_UNICODE[data], bounds[1:-1], ord(" "))
            .tobytes()
            .decode("utf-32-le")
            .split(" ")
        )
        ids = [
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, spelled)
        ]
        return pa.array(ids, pa.list_(pa.int32()))


@lru_cache(maxsize=2)
def load_tokenizer(specification: str) -> CachedTokenizer:
    """The tokenizer with this JSON text, built once per worker so that its cache outlives a task."""
    return CachedTokenizer(specification)
