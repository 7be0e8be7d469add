"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers a group's distinct values in one task's memory. This module instead counts
each distinct value first, then computes the cumulative counts in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.operators.ordered import WindowMeasure, OrderedRows, sum_before, total


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per key and non-null value, with the row counts ``n_equal``, ``n_below`` and per-key ``n_total``.

    Group the result by ``keys`` and aggregate it with ``percentile`` or ``median``.
    """
    counts = (
        df.where(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("n_equal"))
    )
    return distribution_from_counts(counts, keys, value_column)


def distribution_from_counts(
    counts: DataFrame, keys: Sequence[str], value_column: str, **measures: WindowMeasure
) -> DataFrame:
    """Build the ``compute_distribution`` result from precomputed ``n_equal`` counts, adding any extra ``measures``."""
    ordered = OrderedRows.of(counts, keys, [value_column])
    return ordered.with_measures(
        n_below=sum_before("n_equal"), n_total=total("n_equal"), **measures
    ).rows()


def percentile(value_column: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least ``percent`` percent of rows at or below it."""
    meets_rank = (F.col("n_below") + F.col("n_equal")) * 100 >= F.col(
        "n_total"
    ) * percent
    return F.min(F.when(meets_rank, F.col(value_column)))


def median(value_column: str) -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    upper_median = F.max(
        F.when(F.col("n_below") * 2 <= F.col("n_total"), F.col(value_column))
    )
    return percentile(value_column, 50) / 2 + upper_median / 2
