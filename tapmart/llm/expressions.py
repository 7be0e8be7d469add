"""Shared column expressions for text and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark would otherwise inline the expression into higher-order array functions and re-evaluate it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_lines(text: Column | str) -> Column:
    """Split text into lines on line feeds."""
    return F.split(text, "\n")


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))
