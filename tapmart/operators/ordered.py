"""Skew-tolerant window functions over the ordered rows of each key.

A standard window processes all rows of a key in one task, and the house card alone accounts for a large
share of all trips. ``OrderedRows`` range-partitions such hot keys into chunks of consecutive rows and leaves
other keys unsplit. Windows are evaluated per chunk, and a small table with one summary per chunk supplies
the contribution of the key's other chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapmart.functions.columns import ColumnOrName, as_column, zero_if_null
from tapmart.operators.reshape import union_all
from tapmart.operators.sizing import find_hot_keys
from tapmart.schemas import LONG, struct_of
from tapmart.sources.catalog import create_literal_df
from tapmart.sources.scratch import materialize

_CHUNK = "_run"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed in chunks.

    ``over`` applies the function to a value in an ordered window: first to rows, then to chunk summaries.
    ``summary`` aggregates a chunk's values, given their sort key. ``merge`` combines the result within the
    chunk with the carry-over from other chunks, which is null if there is none.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return the value from the key's previous row (``lag``), or null for its first row."""
    return _offset_measure(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> WindowMeasure:
    """Return the value from the key's next row (``lead``), or null for its last row."""
    return _offset_measure(value, F.lead, F.min_by)


def greatest_before(value: ColumnOrName) -> WindowMeasure:
    """Return the maximum non-null value over the key's preceding rows."""
    return _preceding_aggregate(value, F.max, F.greatest)


def least_before(value: ColumnOrName) -> WindowMeasure:
    """Return the minimum non-null value over the key's preceding rows."""
    return _preceding_aggregate(value, F.min, F.least)


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the key's preceding rows, or 0 for its first row."""
    return _preceding_aggregate(
        value,
        F.sum,
        lambda in_chunk, carryover: zero_if_null(in_chunk) + zero_if_null(carryover),
    )


def total(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over all rows of the key."""
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summary=lambda column, _: F.sum(column),
        merge=lambda in_chunk, carryover: F.coalesce(carryover, in_chunk),
    )


def _preceding_aggregate(
    value: ColumnOrName, agg_fn: Callable, merge_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: agg_fn(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda column, _: agg_fn(column),
        merge=merge_fn,
    )


def _offset_measure(
    value: ColumnOrName, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the chunk.
    return WindowMeasure(
        F.struct(as_column(value).alias("value")),
        over=lambda column, window: offset_fn(column).over(window),
        summary=boundary_fn,
        merge=lambda in_chunk, carryover: F.coalesce(in_chunk, carryover)["value"],
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by non-null ``keys`` and sorted ascending by ``order``, with ties in arbitrary order."""

    runs: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Materialize ``df`` and split its hot keys (at most two per partition) into numbered chunks."""
        chunks = materialize(df)
        if hot_keys := find_hot_keys(chunks, keys):
            hot_hashes = F.broadcast(
                create_literal_df(
                    df.sparkSession, list(zip(hot_keys)), struct_of(_hash=LONG)
                )
            )
            is_hot = F.xxhash64(*keys) == F.col("_hash")
            # Chunks are later hash-partitioned, so keep them small enough for several to share a partition.
            n_chunks = ceil(4 * sum(hot_keys.values()))
            range_partitioned = chunks.join(
                hot_hashes, is_hot, "left_semi"
            ).repartitionByRange(n_chunks, *keys, *order_by)
            # Range boundaries vary between executions, so materialize the chunk assignments too.
            hot_chunks = materialize(
                range_partitioned.withColumn(_CHUNK, F.spark_partition_id())
            )
            chunks = union_all(
                [chunks.join(hot_hashes, is_hot, "left_anti"), hot_chunks]
            )
        return cls(chunks, tuple(keys), tuple(order_by))

    def with_measures(self, **measures: WindowMeasure) -> OrderedRows:
        """Add one column per measure. Subsequent calls can reference these columns."""
        is_chunked = _CHUNK in self.runs.columns
        partition_keys = [*self.keys, _CHUNK] if is_chunked else self.keys
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        df = self.runs.withColumns(
            {
                name: measure.over(measure.value, window)
                for name, measure in measures.items()
            }
        )
        if is_chunked:
            df = df.join(F.broadcast(self._carried(measures)), partition_keys, "left")
        merged_columns = [
            measure.merge(
                F.col(name), F.col(f"_carried_{name}") if is_chunked else F.lit(None)
            ).alias(name)
            for name, measure in measures.items()
        ]
        return replace(self, runs=df.select(*self.runs.columns, *merged_columns))

    def with_column(self, name: str, value: Column) -> OrderedRows:
        """Add a column from a row-level expression."""
        return replace(self, runs=self.runs.withColumn(name, value))

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by ``condition``. Subsequent measures use only the remaining rows."""
        return replace(self, runs=self.runs.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.runs.drop(_CHUNK)

    def _carried(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Compute the carry-over for each hot-key chunk. At a few rows per partition, it is safe to broadcast."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.runs.where(F.isnotnull(_CHUNK))
            .groupBy(*self.keys, _CHUNK)
            .agg(
                *[
                    measure.summary(measure.value, sort_key).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_CHUNK)
        carryover_columns = [
            measure.over(F.col(name), window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        return summaries.select(*self.keys, _CHUNK, *carryover_columns)
