"""Streaming deduplication. These streams require the 'update' output mode.

``dropDuplicates`` shuffles every duplicate of a record to one task, which a burst of redeliveries would overload.
Partial aggregation combines the duplicates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.operators.dedup import filter_not_null
from tapmart.operators.reshape import union_all


def deduplicate_stream(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Emit each combination of ``columns`` once, in the micro-batch where it first appears. Drop any with a null."""
    # In a stream, current_timestamp() is the time the batch was planned, and is stable across retries.
    timestamped_df = filter_not_null(stream_df, *columns).withColumn(
        "_batch", F.current_timestamp()
    )
    keys_df = timestamped_df.groupBy(*columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return keys_df.where("_is_new").drop("_is_new")


def with_new_key_markers(stream_df: DataFrame, key: str) -> DataFrame:
    """Add a marker row for each new ``key``, for ``deduplicate_with_counts``. Only keys are kept in the state store."""
    return union_all(
        [
            stream_df.selectExpr(key, "struct(*) AS _record"),
            deduplicate_stream(stream_df, key),
        ]
    )


def deduplicate_with_counts(batch_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a ``with_new_key_markers`` batch, adding a per-batch ``copies`` count and an ``is_new`` flag.

    Records with the same key must be exact duplicates.
    """
    deduplicated_df = batch_df.groupBy(key).agg(
        F.first("_record", ignorenulls=True).alias("record"),
        F.count("_record").alias("copies"),
        F.bool_or(F.isnull("_record")).alias("is_new"),
    )
    return deduplicated_df.select("record.*", "copies", "is_new")
