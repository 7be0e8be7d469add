"""Silver layer: rename, cast, peer-fill and deduplicate bronze to one row per card or transaction.

The library uses three representations of the data:

* *records*: all bronze rows, including duplicates, with staged column names and otherwise unchanged;
* *trips*: one record per transaction, with an integer fare and the original ids and names;
* *silver*: trips, or one record per card, with missing ids and names filled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import sql_string_literal
from tapmart.functions.fares import fare_to_int
from tapmart.functions.times import month_start
from tapmart.operators.dedup import keep_first, keep_first_of_few, filter_not_null
from tapmart.operators.peer_fill import PeerFill, peer_fill_sql
from tapmart.operators.reshape import unpivot_roles
from tapmart.schemas import (
    STAGED_NAMES,
    TAP_ROLES,
    TRIP_COLUMNS,
    TRIPS_SCHEMA,
    UNKNOWN_CORRIDOR,
    UNKNOWN_ID,
    UNKNOWN_TAP_IN,
    UNKNOWN_TAP_OUT,
)
from tapmart.session import run_concurrently
from tapmart.sources.catalog import read_source, register_source
from tapmart.sources.storage import Warehouse

Grain = Literal["card", "transaction"]

SILVER_COLUMNS = (
    "transaction_id",
    "card_id",
    "card_bank_name",
    "card_holder_name",
    "customer_gender",
    "customer_birthdate",
    "payment_amount",
    "tap_in_latitude",
    "tap_in_longitude",
    "tap_out_latitude",
    "tap_out_longitude",
    "corridor_name",
    "corridor_id",
    "direction",
    "tap_in_name",
    "tap_in_id",
    "tap_in_sequence",
    "tap_out_sequence",
    "tap_out_name",
    "tap_out_id",
    "tap_in_timestamp",
    "tap_out_timestamp",
)

# Audit column in the trip star's silver table, listing the id and name columns that were null in the source row.
FILL_AUDIT_COLUMN = "filled_columns"

# Entities with both an id and a name column, mapped to the default name used when peer fill finds no value.
UNKNOWN_NAME_BY_ENTITY = {
    "corridor": UNKNOWN_CORRIDOR,
    "tap_in": UNKNOWN_TAP_IN,
    "tap_out": UNKNOWN_TAP_OUT,
}
PAIRED_COLUMNS = {
    f"{entity}_{suffix}": f"{entity}_{paired_suffix}"
    for entity in UNKNOWN_NAME_BY_ENTITY
    for suffix, paired_suffix in (("id", "name"), ("name", "id"))
}
_FILL_DEFAULTS = {
    f"{entity}_{suffix}": default
    for entity, unknown_name in UNKNOWN_NAME_BY_ENTITY.items()
    for suffix, default in (("id", UNKNOWN_ID), ("name", unknown_name))
}

# Deduplication order: earliest tap-in first, with all other columns as tiebreakers so only exact duplicates tie.
_RECORD_ORDER = tuple(dict.fromkeys(["tap_in_timestamp", *STAGED_NAMES.values()]))
GRAIN_KEYS = {"card": "card_id", "transaction": "transaction_id"}


def stage_records(bronze_df: DataFrame) -> DataFrame:
    """Rename the export's columns to their staged names, passing other columns through.

    Columns loaded as strings or with inferred types are cast to the declared schema. Invalid values become null.
    """
    declared_types = {field.name: field.dataType for field in TRIPS_SCHEMA}
    columns_to_cast = [
        field.name
        for field in bronze_df.schema
        if declared_types.get(field.name, field.dataType) != field.dataType
    ]
    if columns_to_cast:
        bronze_df = bronze_df.withColumns(
            {
                name: F.col(name).try_cast(declared_types[name])
                for name in columns_to_cast
            }
        )
    return bronze_df.toDF(*[STAGED_NAMES.get(name, name) for name in bronze_df.columns])


def with_integer_fare(records: DataFrame) -> DataFrame:
    """Cast ``payment_amount``, if present, to a non-null integer."""
    if "payment_amount" not in records.columns:
        return records
    return records.withColumn("payment_amount", fare_to_int("payment_amount"))


def unpivot_taps(df: DataFrame, *suffixes: str, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each trip into two rows, with ``tap_role`` and one column per suffix, such as 'id' or 'latitude'."""
    roles = [
        {"tap_role": F.lit(role), **{suffix: f"{role}_{suffix}" for suffix in suffixes}}
        for role in TAP_ROLES
    ]
    return unpivot_roles(df, roles, keep)


def one_record_per(
    records: DataFrame, grain: Grain, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Deduplicate to the earliest record with a card id per card or transaction, and select ``columns``.

    Sort columns after the last requested column cannot affect the result and are pruned.
    """
    key = GRAIN_KEYS[grain]
    order_by = _RECORD_ORDER[: max(map(_RECORD_ORDER.index, columns)) + 1]
    deduplicate = (
        partial(keep_first_of_few, columns=columns)
        if grain == "transaction"
        else keep_first
    )
    return with_integer_fare(
        deduplicate(
            filter_not_null(records, "card_id", key), [key], order_by
        ).selectExpr(*columns)
    )


def learn_peers(
    records: DataFrame,
    columns: Sequence[str] = SILVER_COLUMNS,
    match_nulls: bool = True,
) -> PeerFill:
    """Build peer-fill lookups for the id and name columns in ``columns``, using all records with a card id."""
    column_pairs = {
        column: PAIRED_COLUMNS[column] for column in columns if column in PAIRED_COLUMNS
    }
    return PeerFill.learn(
        filter_not_null(records, "card_id"), column_pairs, match_nulls
    )


def fill_missing_values(df: DataFrame, peer_fill: PeerFill) -> DataFrame:
    """Fill null ids and names using ``peer_fill``, falling back to the unknown-member defaults."""
    defaults = {
        column: F.coalesce(column, F.lit(_FILL_DEFAULTS[column]))
        for column in peer_fill.partners
    }
    return peer_fill.apply(df).withColumns(defaults)


def build_silver(
    bronze_df: DataFrame,
    grain: Grain,
    columns: Sequence[str] = SILVER_COLUMNS,
    match_nulls: bool = True,
) -> DataFrame:
    """Build silver at the given grain. Requesting fewer ``columns`` avoids unnecessary scans and lookups.

    Peer-fill lookups are built from all records but applied only to the deduplicated rows.
    ``FILL_AUDIT_COLUMN`` can be requested along with the id and name columns.
    """
    records = stage_records(bronze_df)
    if PAIRED_COLUMNS.keys().isdisjoint(columns):
        return one_record_per(records, grain, columns)
    paired_columns = [
        PAIRED_COLUMNS[column] for column in columns if column in PAIRED_COLUMNS
    ]
    required_columns = [
        column
        for column in dict.fromkeys([*columns, *paired_columns])
        if column != FILL_AUDIT_COLUMN
    ]
    steps = [
        partial(one_record_per, records, grain, required_columns),
        partial(learn_peers, records, columns, match_nulls),
    ]
    deduped_df, peer_fill = run_concurrently(bronze_df.sparkSession, steps)
    if FILL_AUDIT_COLUMN in columns:
        deduped_df = deduped_df.withColumn(
            FILL_AUDIT_COLUMN,
            F.concat_ws(
                ",", *[F.when(F.isnull(name), name) for name in paired_columns]
            ),
        )
    return fill_missing_values(deduped_df, peer_fill).selectExpr(*columns)


def revert_filled_values(silver_df: DataFrame) -> DataFrame:
    """Reset the ids and names listed in ``FILL_AUDIT_COLUMN`` to null."""
    return silver_df.withColumns(
        {
            name: F.when(~F.col(FILL_AUDIT_COLUMN).contains(name), F.col(name))
            for name in PAIRED_COLUMNS
        }
    )


class PrebuiltSource(str):
    """A source directory path paired with the ``warehouse`` containing the trip star built from it.

    When passed as ``data_dir``, jobs read trips or silver from the warehouse instead of reprocessing
    bronze. Jobs that count raw records need no cleaning and still read from the source directory.
    """

    warehouse: Warehouse

    def __new__(cls, data_dir: str, warehouse: Warehouse) -> PrebuiltSource:
        if not warehouse.table("fct_trip").exists():
            raise FileNotFoundError(f"{warehouse.location} holds no trip star")
        instance = super().__new__(cls, data_dir)
        instance.warehouse = warehouse
        return instance


def load_records(
    spark: SparkSession, data_dir: str, table: str = "trips_raw"
) -> DataFrame:
    """Load a source table with staged column names."""
    return stage_records(read_source(spark, data_dir, table))


def load_trips(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Load one record per transaction, leaving missing ids and names unfilled."""
    if isinstance(data_dir, PrebuiltSource):
        return revert_filled_values(data_dir.warehouse.table("silver").read()).select(
            *columns
        )
    return one_record_per(load_records(spark, data_dir), "transaction", columns)


def load_silver(
    spark: SparkSession,
    data_dir: str,
    grain: Grain,
    columns: Sequence[str] = SILVER_COLUMNS,
) -> DataFrame:
    """Build silver from the bronze table in ``data_dir``, or read it from a ``PrebuiltSource`` at transaction grain."""
    if isinstance(data_dir, PrebuiltSource) and grain == "transaction":
        return data_dir.warehouse.table("silver").read().select(*columns)
    return build_silver(read_source(spark, data_dir, "trips_raw"), grain, columns)


def publish_silver(
    name: str, silver_df: DataFrame, grain: Grain, warehouse: Warehouse
) -> DataFrame:
    """Write silver to the table ``name``, partitioned by tap-in month."""
    description = f"The earliest record of each {grain}, typed and with gaps in ids and names filled."
    return warehouse.publish(
        name, silver_df, month_start("tap_in_timestamp"), description
    )


def publish_silver_view(
    spark: SparkSession, source: str, view: str, grain: Grain
) -> DataFrame:
    """Create a silver view over the bronze table ``source``. It is temporary unless ``view`` is a qualified name.

    The view is not materialized, so every query cleans the current bronze data. For large tables with
    many readers, the silver table written by a rebuild is cheaper.
    """
    key = GRAIN_KEYS[grain]
    cast_exprs = (
        f"try_cast({raw_name} AS {data_type.simpleString()}) AS {name}"
        for raw_name, data_type, name in TRIP_COLUMNS
    )
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(_RECORD_ORDER)})"
    )
    fill_exprs = {
        column: f"coalesce({column}, {sql_string_literal(default)})"
        for column, default in _FILL_DEFAULTS.items()
    }
    fill_exprs["payment_amount"] = "coalesce(try_cast(payment_amount AS int), 0)"
    spark.sql(f"""
        CREATE OR REPLACE {"" if "." in view else "TEMPORARY"} VIEW {view} AS
        WITH records AS (SELECT * FROM (SELECT {", ".join(cast_exprs)} FROM {source}) WHERE card_id IS NOT NULL),
        kept AS (SELECT * FROM (SELECT *, {row_number_sql} AS place FROM records WHERE {key} IS NOT NULL) WHERE place = 1)
        SELECT {", ".join(f"{fill_exprs.get(column, column)} AS {column}" for column in SILVER_COLUMNS)}
        FROM ({peer_fill_sql("kept", "records", SILVER_COLUMNS, PAIRED_COLUMNS)})
    """)
    return spark.table(view)


def silver_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``silver_by_card`` view with the earliest record per card."""
    return publish_silver_view(
        spark, register_source(spark, data_dir, "trips_raw"), "silver_by_card", "card"
    )


def silver_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``silver_by_transaction`` view with the earliest record per transaction."""
    source = register_source(spark, data_dir, "trips_raw")
    return publish_silver_view(spark, source, "silver_by_transaction", "transaction")


def peer_fill_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill ids and names for all records with a card id, using the defaults when both id and name are null."""
    records = filter_not_null(load_records(spark, data_dir), "card_id")
    filled_df = fill_missing_values(records, learn_peers(records, match_nulls=False))
    return filled_df.select("transaction_id", "card_id", *PAIRED_COLUMNS)
