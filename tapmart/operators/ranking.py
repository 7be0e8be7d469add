"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, rank_by: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``rank_by``, then ascending ``tiebreaker``, with a 1-based ``rank_no``.

    Each task keeps its local top ``k``; only those rows are merged and ranked.
    """
    order_by = [F.desc(rank_by), F.asc(tiebreaker)]
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], rank_by: str, tiebreaker: str, k: int
) -> DataFrame:
    """Return the ``top_k`` rows per key. Spark limits each input partition to ``k`` rows per key before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(rank_by), F.asc(tiebreaker))
    )
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= k)
