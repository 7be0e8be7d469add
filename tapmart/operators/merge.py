"""Change detection for incremental upserts, so that only new or changed rows are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.operators.dedup import keep_first
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Table


def join_existing_rows(
    incoming: DataFrame, table: Table, skip: Sequence[str] = ()
) -> DataFrame:
    """Left join ``incoming`` to ``table``, adding the existing row as the struct ``stored`` (null if absent).

    ``incoming`` must have one row per non-null table key. Rows in the ``skip`` directories are treated as absent.
    """
    incoming = materialize(incoming)
    keys = list(table.keys)
    existing = table.lookup(incoming, keys, skip=skip)
    return incoming.join(
        existing.selectExpr(*keys, "struct(*) AS stored"), keys, "left"
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``version_columns``."""
    return keep_first(df, keys, [F.desc(column) for column in version_columns])


def get_new_or_updated_records(
    incoming: DataFrame,
    table: Table,
    version_columns: Sequence[str],
    skip: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest incoming record if it is new or supersedes the existing row, added as ``stored``.

    Upserting the result is idempotent and independent of batch boundaries and order. Callers that do not use
    ``stored`` can ``skip`` the table's oldest directories if every incoming record is newer than all rows in them.
    """
    stored_version = F.struct(*[f"stored.{column}" for column in version_columns])
    joined = join_existing_rows(
        get_latest_records(incoming, table.keys, version_columns), table, skip
    )
    return joined.where(
        F.col("stored").isNull() | (F.struct(*version_columns) > stored_version)
    )


def add_deltas_to_totals(deltas: DataFrame, table: Table) -> DataFrame:
    """Return updated totals for the keys in ``deltas`` by summing each non-key column and adding the stored total."""
    measures = [column for column in deltas.columns if column not in table.keys]
    delta_sums = deltas.groupBy(*table.keys).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )
    totals = [
        (F.col(measure) + F.coalesce(f"stored.{measure}", F.lit(0))).alias(measure)
        for measure in measures
    ]
    return join_existing_rows(delta_sums, table).select(*table.keys, *totals)
