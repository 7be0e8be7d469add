"""Streaming source for the live feed: Parquet files of trip records in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapmart.schemas import FEED_SCHEMA

# Cap the micro-batch size when processing a backlog to limit reprocessing after a failure.
MAX_BATCH_BYTES = 8 * 2**30


def batch_limit_options(files_per_batch: int | None) -> dict[str, str]:
    """Return the file source option that limits a micro-batch by file count if given, otherwise by bytes."""
    if files_per_batch is None:
        return {"maxBytesPerTrigger": str(MAX_BATCH_BYTES)}
    return {"maxFilesPerTrigger": str(files_per_batch)}


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed from the directory or single file at ``path`` using its declared schema."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source accepts a single file only if the path is a glob pattern.
    pattern = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**batch_limit_options(files_per_batch))
        .parquet(pattern)
    )
