"""Estimate table sizes and key skew to choose an execution plan. These choices never affect results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tapmart.functions.columns import zero_if_null
from tapmart.session import get_shuffle_partitions
from tapmart.sources.scratch import materialize

# Default thresholds for plan selection. Override them with ``spark.tapmart.<name>`` in the session config.
DEFAULT_LIMITS = {
    # Maximum memory per executor for a broadcast lookup table whose size has been measured.
    "maxBroadcastBytes": 200_000_000,
    # Below this row count, splitting a key across tasks costs more time than it saves.
    "minHotRows": 20_000,
}

_HASH_TABLE_ROW_BYTES, _SLOT_BYTES = 64, 8
# Expected number of sampled rows for a key right at the hot-key threshold.
_PROBES = 100


def fits_broadcast(spark: SparkSession, n_rows: int, text_bytes: int = 0) -> bool:
    """Return whether a narrow table with the given row count and text size is small enough to broadcast."""
    return n_rows * _HASH_TABLE_ROW_BYTES + text_bytes <= _get_limit(
        spark, "maxBroadcastBytes"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size, including nested values, is within the limit.

    Otherwise both sides of the join are plain shuffles, which lets Spark split skewed partitions.
    """
    spark = df.sparkSession
    if estimate_table_bytes(df) <= get_auto_broadcast_threshold(spark):
        return df
    n_rows, size_bytes = df.agg(
        F.count("*"),
        zero_if_null(F.sum(_estimate_memory_bytes(F.struct("*"), df.schema))),
    ).first()
    return F.broadcast(df) if fits_broadcast(spark, n_rows, size_bytes) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and apply ``broadcast_if_small``."""
    return broadcast_if_small(materialize(df))


def get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum table size, in bytes, that Spark broadcasts automatically."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a materialized table's size from file statistics, without running a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def exceeds_broadcast_limit(df: DataFrame, times: int = 100) -> bool:
    """Return whether a materialized table exceeds the broadcast limit by more than a factor of ``times``."""
    spark = df.sparkSession
    return estimate_table_bytes(df) > times * max(
        _get_limit(spark, "maxBroadcastBytes"), get_auto_broadcast_threshold(spark)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the ``xxhash64`` of each hot key to its estimated row count as a multiple of the hot-key threshold.

    A hot key fills at least half a shuffle partition. With at most two per partition, they are safe to collect.
    """
    spark, n_rows = df.sparkSession, df.count()
    hot_threshold = max(
        n_rows / get_shuffle_partitions(spark) / 2, _get_limit(spark, "minHotRows")
    )
    if n_rows <= hot_threshold:
        return {}
    sample_fraction = min(_PROBES / hot_threshold, 1.0)
    grouped_sample = (
        df.select(F.xxhash64(*keys).alias("hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("hash")
    )
    relative_sizes = grouped_sample.agg(
        (F.count("*") / sample_fraction / hot_threshold).alias("size")
    )
    return dict(relative_sizes.where(F.col("size") >= 1).collect())


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate in-memory size as one fixed slot per value and nested element, plus string and binary lengths."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + zero_if_null(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _estimate_memory_bytes(item, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_memory_bytes(F.map_entries(value), ArrayType(entry_type))
    return slot_bytes


def _get_limit(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(f"spark.tapmart.{name}", str(DEFAULT_LIMITS[name])))
