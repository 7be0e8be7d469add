"""Typed content parts of a chat message, and visitors that convert any part to a single column expression."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapmart.llm.expressions import empty_if_null

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
# Exclusive upper bound on a plausible attachment size, in pixels per side, seconds or pages.
_SIZE_LIMIT = 10_000_000


def content_part(kind: str, **fields: object) -> Column:
    """Build a part struct of type ``kind`` from columns or literals. Omitted fields are null."""
    if unknown_fields := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a part has no field {min(unknown_fields)!r}")
    values = fields | {"type": kind}
    return F.struct(
        *[
            F.lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        ]
    )


def is_text(part: Column) -> Column:
    """Check whether a part is text. Null parts and parts with a null type count as text."""
    return F.coalesce(part["type"], F.lit("text")) == "text"


class PartVisitor(ABC):
    """Base visitor with one method per part type. Unknown types are treated as documents."""

    def visit(self, part: Column) -> Column:
        """Build an expression that dispatches on the part's type."""
        return (
            F.when(is_text(part), self.text(part))
            .when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a part with ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit a part with ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit a part with ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a part with ``uri`` and ``pages``."""


@dataclass(frozen=True)
class TokenCounter(PartVisitor):
    """Counts the model input tokens for a part. Text counts are estimated from byte length.

    Attachments with a missing or invalid size fall back to a default size.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    usual_pixels: int = 448
    usual_seconds: float = 30.0

    def text(self, part: Column) -> Column:
        return F.ceil(
            F.octet_length(empty_if_null(part["text"])) / self.bytes_per_token
        )

    def image(self, part: Column) -> Column:
        width, height = (
            _size_or_default(part[dimension], self.usual_pixels)
            for dimension in ("width", "height")
        )
        return F.ceil(width / self.patch_pixels) * F.ceil(height / self.patch_pixels)

    def audio(self, part: Column) -> Column:
        return F.ceil(
            _size_or_default(part["seconds"], self.usual_seconds)
            * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return _size_or_default(part["pages"], 1).cast("long") * self.tokens_per_page


def _size_or_default(size: Column, default: float) -> Column:
    return F.when((size > 0) & (size < _SIZE_LIMIT), size).otherwise(default)
