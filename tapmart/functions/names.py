"""Normalization and fuzzy matching of stop names."""

from __future__ import annotations

import re
import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapmart.functions.columns import ColumnOrName

# Unicode ranges for Latin, Greek and Cyrillic letters, Latin Extended Additional, and full-width forms.
_CODE_POINT_RANGES = (range(0x41, 0x530), range(0x1E00, 0x1F00), range(0xFF10, 0xFF5B))
_COMBINING_MARKS_PATTERN = r"[\u0300-\u036f]"


def _build_accent_folding_map() -> dict[str, str]:
    """Map characters to their lowercase, unaccented forms, omitting unchanged and multi-character results."""
    chars = filter(str.isalnum, map(chr, chain(*_CODE_POINT_RANGES)))
    mapping = {
        char: re.sub(
            _COMBINING_MARKS_PATTERN, "", unicodedata.normalize("NFKD", char.lower())
        )
        for char in chars
    }
    return {
        char: folded
        for char, folded in mapping.items()
        if len(folded) == 1 and folded != char
    }


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name, strip accents and separate words with single spaces. Return null if it has no words."""
    mapping = _build_accent_folding_map()
    folded = F.regexp_replace(
        F.translate(name, "".join(mapping), "".join(mapping.values())),
        _COMBINING_MARKS_PATTERN,
        "",
    )
    return F.nullif(
        F.trim(F.regexp_replace(folded, r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit("")
    )


def edit_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the normalized Levenshtein similarity, ``1 - distance / max_length``, or 0 if either input is null."""
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    return F.coalesce(1 - F.levenshtein(left, right) / max_length, F.lit(0.0))
