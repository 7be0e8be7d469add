"""Iterative proportional fitting of a sparse table to given row and column totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def fit_to_margins(cells: DataFrame, iterations: int) -> DataFrame:
    """Add ``fitted`` by scaling the positive ``seed`` to the column totals, then the row totals, in each iteration.

    Every record in ``cells`` needs ``row``, ``column``, ``row_target`` and ``column_target``. The input is
    read in every iteration, so it should be materialized. Cells are never rewritten: an iteration only updates
    one scaling factor per row and per column, and a fitted value is the seed times both factors.
    """
    if iterations < 1:
        raise ValueError("fitting takes at least one pass")
    column_factors = _compute_scaling_factors(
        cells.withColumn("row_factor", F.lit(1.0)), "column", "row"
    )
    for iteration in range(1, iterations):
        row_factors = _compute_scaling_factors(
            column_factors.join(cells, "column"), "row", "column"
        )
        column_factors = _compute_scaling_factors(
            row_factors.join(cells, "row"), "column", "row"
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations - 1:
            column_factors = materialize(column_factors)
    scaled = cells.join(column_factors, "column")
    fitted = F.col("seed") * F.col("column_factor") * F.col("row_factor")
    return scaled.join(_compute_scaling_factors(scaled, "row", "column"), "row").select(
        *cells.columns, fitted.alias("fitted")
    )


def _compute_scaling_factors(cells: DataFrame, axis: str, other_axis: str) -> DataFrame:
    """Compute the factor that scales each row or column to its target, given the factors of ``other_axis``."""
    return cells.groupBy(axis).agg(
        F.expr(f"max({axis}_target) / sum(seed * {other_axis}_factor) AS {axis}_factor")
    )
