"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapmart.plans.silver import stage_records
from tapmart.schemas import SOURCE_SCHEMAS, STAGED_NAMES


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(timestamp: str) -> datetime:
    """Parse a wall-clock timestamp. The date defaults to Monday, 7 April 2025."""
    return datetime.fromisoformat(
        timestamp if "-" in timestamp else f"2025-04-07 {timestamp}"
    )


def trip(transaction_id: str | None, **values: object) -> dict:
    """Build a default trip record with staged column names, applying ``values`` as overrides."""
    route = {"corridor_id": "1", "tap_in_id": "S1", "tap_out_id": "S2"}
    timestamps = {"tap_in_timestamp": at("08:00"), "tap_out_timestamp": at("08:30")}
    return (
        {"transaction_id": transaction_id, "card_id": 1, "payment_amount": 4000.0}
        | route
        | timestamps
        | values
    )


def make_source_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow source table from rows with staged column names. Missing columns are null."""
    schema = SOURCE_SCHEMAS[name]
    staged_to_raw = {
        STAGED_NAMES.get(column, column): column for column in schema.names
    }
    raw_rows = [
        {staged_to_raw[column]: value for column, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(raw_rows, to_arrow_schema(schema))


def write_sources(folder: Path, **tables: Iterable[Mapping] | None) -> str:
    """Write the source tables to ``folder`` as Parquet. Omitted tables are empty; tables set to None are skipped."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (dict.fromkeys(SOURCE_SCHEMAS, ()) | tables).items():
        if rows is not None:
            pq.write_table(make_source_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_bronze_df(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "trips_raw"
) -> DataFrame:
    """Return the output of ``make_source_table`` as a DataFrame."""
    return spark.createDataFrame(make_source_table(table, rows), SOURCE_SCHEMAS[table])


def make_staged_df(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "trips_raw"
) -> DataFrame:
    """Return the output of ``make_source_table`` as a DataFrame with staged column names."""
    return stage_records(make_bronze_df(spark, rows, table))


def make_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the DDL schema string ``columns``."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float columns first, so that floating-point error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, value)
            for value in (0 if isinstance(cell, float) else cell for cell in row)
        ]
        return exact_key, [
            (math.isnan(cell), 0 if math.isnan(cell) else cell)
            for cell in row
            if isinstance(cell, float)
        ]

    return sorted(rows, key=sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows read by its file scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def distinct_rows(data_dir: str, *columns: str, table: str = "trips_raw") -> set[tuple]:
    """Return the distinct combinations of ``columns`` in a source table, excluding any that contain a null."""
    return {
        row
        for row in connect_duckdb(data_dir).table(table).select(*columns).fetchall()
        if None not in row
    }


def ride_seconds(data_dir: str) -> dict[tuple[str, str], list[float]]:
    """Return the positive durations of distinct rides, in seconds, for each known origin-destination pair."""
    rides = distinct_rows(
        data_dir, "transID", "tapInStops", "tapOutStops", "tapInTime", "tapOutTime"
    )
    durations: dict[tuple[str, str], list[float]] = {}
    for _, origin, destination, start, end in rides:
        if start < end and "-1" not in (origin, destination):
            durations.setdefault((origin, destination), []).append(
                (end - start).total_seconds()
            )
    return durations


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns and rows returned by ``sql``, in any order, within a float tolerance."""
    connection = connect_duckdb(data_dir)
    reference = connection.sql(sql)
    assert sorted(df.columns) == sorted(reference.columns)
    expected = sort_rows(
        reference.select(*[f'"{column}"' for column in df.columns]).fetchall()
    )
    actual = collect_rows(df)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{df.columns}\n got {actual_row}\n not {expected_row}"
    assert len(actual) == len(expected)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and type(one) is type(other)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
