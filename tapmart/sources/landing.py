"""Readers for the landing directory, where garages deliver CSV files that each start with a header line."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.sources.feed import batch_limit_options
from tapmart.sources.files import hadoop_path


def read_landing(
    spark: SparkSession, landing_dir: str, file_name: Column | None = None
) -> DataFrame:
    """Read every ``line`` under ``landing_dir`` with its ``file_name``. Pass the result to ``drop_headers`` next.

    The name defaults to the path relative to ``landing_dir``. Override it with ``file_name`` for senders that
    split a file into parts.
    """
    return _select_lines(
        spark.read.text(landing_dir, recursiveFileLookup=True), landing_dir, file_name
    )


def stream_landing(
    spark: SparkSession,
    landing_dir: str,
    file_name: Column | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the same rows as ``read_landing``, processing each file once."""
    reader = spark.readStream.options(**batch_limit_options(files_per_batch))
    return _select_lines(
        reader.text(landing_dir, recursiveFileLookup=True), landing_dir, file_name
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of content. ``lines`` must come directly from the scan.

    Spark's text source has no line numbers, but a task reads its file splits sequentially, each from its
    start. Only each line's split hash is sent to the Python UDF, which detects split boundaries where it changes.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            previous = pc.bit_wise_not(batch[:1]) if previous is None else previous
            yield pc.not_equal(batch, pa.concat_arrays([previous, batch[:-1]]))
            previous = batch[-1:]

    flagged_df = lines.withColumn(
        "opens_piece", differs_from_previous.asNondeterministic()("piece")
    )
    return flagged_df.where(~(F.col("opens_piece") & F.col("piece_opens_file"))).select(
        "file_name", "line"
    )


def _relative_file_path(spark: SparkSession, landing_dir: str) -> Column:
    """Return each file's path relative to ``landing_dir``, or to its static prefix if it is a glob pattern.

    Falls back to the base name if ``landing_dir`` is the file itself.
    """
    static_prefix = re.sub(r"/[^/]*[*?{\[].*", "", landing_dir)
    root = (
        hadoop_path(spark, static_prefix or "/")[1].toUri().getRawPath().rstrip("/")
        + "/"
    )
    path = F.col("_metadata.file_path")
    base_name = F.col("_metadata.file_name")
    rel_path = F.when(
        path.contains(root), F.substr(path, F.instr(path, root) + len(root))
    ).otherwise(base_name)
    return F.when(
        rel_path.contains("%"),
        F.url_decode(F.replace(rel_path, F.lit("+"), F.lit("%2B"))),
    ).otherwise(rel_path)


def _select_lines(
    text_df: DataFrame, landing_dir: str, file_name: Column | None
) -> DataFrame:
    return text_df.select(
        (
            _relative_file_path(text_df.sparkSession, landing_dir)
            if file_name is None
            else file_name
        ).alias("file_name"),
        F.col("value").alias("line"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("piece"),
        (F.col("_metadata.file_block_start") == 0).alias("piece_opens_file"),
    )
