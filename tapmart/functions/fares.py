"""Column expressions for fare amounts."""

from __future__ import annotations

from pyspark.sql import Column

from tapmart.functions.columns import ColumnOrName, as_column, zero_if_null


def fare_to_int(amount: ColumnOrName) -> Column:
    """Cast a fare to int, truncating toward zero. Null, NaN and out-of-range values become 0."""
    return zero_if_null(as_column(amount).try_cast("int"))
