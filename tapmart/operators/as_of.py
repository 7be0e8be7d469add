"""As-of (point-in-time) join: look up the value in effect at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.operators.ordered import OrderedRows, greatest_before
from tapmart.operators.reshape import union_all


def join_as_of(
    events: DataFrame, changes: DataFrame, key_col: str, time_col: str, seq_col: str
) -> DataFrame:
    """Add to each event the value columns of its key's latest change at or before it, or nulls if there is none.

    Both sides must have non-null ``key_col``, ``time_col`` and ``seq_col``, and no other columns in common.
    Ties between changes at the same time go to the highest ``seq_col``; on events it only has to vary, so that
    many events with one timestamp can be split across partitions. The sides are unioned and sorted instead of
    joined, which keeps the work linear even for a skewed key with many events and many changes.
    """
    value_cols = [
        column
        for column in changes.columns
        if column not in (key_col, time_col, seq_col)
    ]
    packed = changes.select(
        key_col,
        time_col,
        seq_col,
        F.struct(time_col, seq_col, *value_cols).alias("_change"),
    )
    timeline = union_all([events, packed]).withColumn(
        "_is_event", F.col("_change").isNull()
    )
    ordered = OrderedRows.of(timeline, [key_col], [time_col, "_is_event", seq_col])
    matched = (
        ordered.with_measures(_held=greatest_before("_change"))
        .rows()
        .where("_is_event")
    )
    return matched.select(
        *events.columns, *[f"_held.{column}" for column in value_cols]
    )
