"""Helpers for reading the corpus tables and joining per-document results back to their rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.operators.sizing import estimate_table_bytes, materialize_lookup
from tapmart.sources.catalog import source_path

_MEGABYTE = 1 << 20
_ROW_GROUP_BYTES = 128 * _MEGABYTE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(source_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table.

    Text processing is expensive, so a table too small to be read in parallel is repartitioned.
    """
    documents = read_table(spark, data_dir, "documents")
    size_bytes = estimate_table_bytes(documents)
    num_partitions = min(spark.sparkContext.defaultParallelism, size_bytes // _MEGABYTE)
    if size_bytes < _ROW_GROUP_BYTES and len(documents.inputFiles()) < num_partitions:
        return documents.repartition(num_partitions, "doc_id")
    return documents


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of the vocabulary file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def document_key(*columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the columns that a document's result depends on.

    The key is safe to join on even with duplicate or null ids, because rows with the same key get the same result.
    """
    return F.struct(
        F.col("doc_id"),
        F.xxhash64(F.struct(*columns), *map(F.isnull, columns)).alias("content"),
    )


def exclude_documents(
    documents: DataFrame, key: Column, rejected: DataFrame
) -> DataFrame:
    """Anti-join ``documents`` on ``key`` against the single column of ``rejected``, preserving all columns."""
    rejected_keys = materialize_lookup(rejected.toDF("rejected_key"))
    return documents.join(
        rejected_keys, key == rejected_keys["rejected_key"], "left_anti"
    )
