"""Helpers for reading source tables and publishing views and managed tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapmart.schemas import SOURCE_SCHEMAS, TEXT


def source_path(data_dir: str, name: str) -> str:
    """Return the path to the Parquet file or directory for the source table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(data_dir, name))


def register_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a source table as a temporary view and return the view name."""
    view_name = f"source_{name}"
    register_view(read_source(spark, data_dir, name), view_name)
    return view_name


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with headers in permissive mode, keeping lines that violate ``schema`` in ``_corrupt_record``.

    Without a schema, Spark infers the types. Inference takes a second pass and turns ids such as '007' into
    numbers, so use it only for exploration. ``plans.bronze`` loads bronze with strict parsing.
    """
    reader = spark.read.options(
        header=True, escape='"', columnNameOfCorruptRecord="_corrupt_record"
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, StructType(list(schema)).add("_corrupt_record", TEXT))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view, which is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite the managed table ``name`` with ``df`` and return the saved table.

    The write is not atomic for plain file formats; use ``storage.Table`` for atomic writes.
    """
    df.write.format(fmt).mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)
