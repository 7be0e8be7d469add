"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace nulls with zero."""
    return F.coalesce(column, F.lit(0))


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Sum ``column`` over rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(column))))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the value with the highest non-null count in pre-aggregated rows, breaking ties by smallest value."""
    count = as_column(count)
    sort_key = F.struct((-count).alias("rarity"), as_column(value).alias("value"))
    return F.min(F.when(count.isNotNull(), sort_key))["value"]
