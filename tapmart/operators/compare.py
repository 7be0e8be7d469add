"""Row-level comparison of two table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join two snapshots on the unique ``key`` into ``old`` and ``new`` structs, null where absent.

    ``changed_columns`` lists the columns that differ, in schema order. Null equals null and NaN equals NaN.
    """
    old_records = old_df.select(key, F.struct(*old_df.columns).alias("old"))
    joined = old_records.join(
        new_df.select(key, F.struct(*old_df.columns).alias("new")), key, "full"
    )
    changed_names = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in old_df.columns
    ]
    in_both = F.isnotnull("old") & F.isnotnull("new")
    return joined.withColumn(
        "changed_columns", F.when(in_both, F.array_compact(F.array(*changed_names)))
    )
