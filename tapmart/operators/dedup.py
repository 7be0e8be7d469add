"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapmart.functions.columns import ColumnOrName, sql_name
from tapmart.operators.sizing import (
    exceeds_broadcast_limit,
    fits_broadcast,
    find_hot_keys,
    materialize_lookup,
)
from tapmart.sources.scratch import materialize

_ROW_NUMBER = "_place"


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. The result is deterministic if only identical rows tie on ``order_by``.

    Spark applies the group limit before and after the shuffle, so each input partition shuffles
    at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn(_ROW_NUMBER, row_number)
        .where(F.col(_ROW_NUMBER) == 1)
        .drop(_ROW_NUMBER)
    )


def keep_first_of_few(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate a wide, materialized table with mostly unique keys, returning ``columns`` (default: all).

    The result matches ``keep_first``. If the duplicate keys fit in a broadcast, only their rows are shuffled and
    sorted. Other rows bypass the shuffle, preserving predicate pushdown and column pruning. Otherwise, if few
    columns are requested and the tied keys are expected to fit in a broadcast, only those columns are shuffled.
    The fallback is one full shuffle. A pre-shuffle group limit needs a sort, so it only pays off with hot keys.
    """
    key_hash = F.xxhash64(*keys)
    columns = columns or rows.columns
    duplicate_hashes = (
        None
        if exceeds_broadcast_limit(rows)
        else _duplicate_hashes_if_small(rows, key_hash)
    )
    if duplicate_hashes is not None:
        hash_matches = key_hash == F.col("_hash")
        deduplicated = keep_first(
            rows.join(duplicate_hashes, hash_matches, "left_semi"), keys, order_by
        )
        return (
            rows.join(duplicate_hashes, hash_matches, "left_anti")
            .union(deduplicated)
            .select(*columns)
        )
    if 4 * len(columns) <= len(order_by) and not exceeds_broadcast_limit(
        rows, times=1000
    ):
        return _keep_first_by_leading_column(rows, keys, order_by, columns)
    return keep_first(
        rows if find_hot_keys(rows, keys) else rows.repartition(*keys), keys, order_by
    ).select(*columns)


def _keep_first_by_leading_column(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Deduplicate by the first sort column, reading the others only when tied rows differ in ``columns``."""
    key = F.struct(*keys)
    payload = F.struct(*columns).alias("wanted")
    digest = F.xxhash64(*columns, *map(F.isnull, columns))
    min_digest_row = F.min(F.struct(order_by[0], digest.alias("digest"), payload))
    max_digest_row = F.min(F.struct(order_by[0], F.bitwise_not(digest).alias("digest")))
    digests_match = min_digest_row["digest"] == F.bitwise_not(max_digest_row["digest"])
    by_key = rows.groupBy(key.alias("_key")).agg(
        F.when(digests_match, min_digest_row["wanted"]).alias("wanted")
    )
    first_pass = materialize(
        by_key.withColumn("_key", F.when(F.isnull("wanted"), F.col("_key")))
    )
    tied_keys = materialize_lookup(filter_not_null(first_pass, "_key").select("_key"))
    resolved_ties = keep_first(
        rows.join(tied_keys, key == F.col("_key"), "left_semi"), keys, order_by
    )
    return (
        filter_not_null(first_pass, "wanted")
        .select("wanted.*")
        .union(resolved_ties.select(*columns))
    )


def _duplicate_hashes_if_small(rows: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return duplicate key hashes, or None if too large to broadcast. Collisions only cause extra rows to be shuffled."""
    duplicate_hashes = materialize(
        rows.groupBy(key_hash.alias("_hash")).count().where("count > 1").drop("count")
    )
    return (
        F.broadcast(duplicate_hashes)
        if fits_broadcast(rows.sparkSession, duplicate_hashes.count())
        else None
    )


def distinct_non_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` that contain no nulls."""
    return filter_not_null(rows.select(*columns), *columns).distinct()


def distinct_join_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows as ``distinct_non_null``, for the lookup side of a join on ``columns``.

    Spark splits a skewed join only if both sides come directly from a shuffle. Grouping by a struct
    prevents the join from reusing this aggregation's partitioning, and adds no cost to a broadcast join.
    """
    return (
        filter_not_null(rows, *columns)
        .select(F.struct(*columns).alias("key"))
        .distinct()
        .select("key.*")
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN values."""
    return rows.where(
        " AND ".join(f"{sql_name(column)} IS NOT NULL" for column in columns)
    )
