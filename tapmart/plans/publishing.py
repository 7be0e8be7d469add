"""Publish the warehouse tables to the catalog and build their data dictionary."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import sql_name
from tapmart.operators.reshape import union_all
from tapmart.plans.gold import CARD_STAR, publish_models
from tapmart.plans.incremental import fact_merge_upsert
from tapmart.plans.silver import build_silver, publish_silver
from tapmart.session import run_concurrently
from tapmart.sources.catalog import create_literal_df, read_source
from tapmart.sources.storage import Target, Warehouse
from tapmart.streaming.live import load_live_records
from tapmart.streaming.trips import live_revenue

_BRONZE = "trips_raw"
_SILVER = "silver_by_card"
_MERGED = "fact_merge_upsert"
_LIVE = "stream_daily_revenue"
TABLE_LAYERS = {_BRONZE: "bronze", _SILVER: "silver"} | dict.fromkeys(
    [*CARD_STAR, _MERGED, _LIVE], "gold"
)


def publish_warehouse(data_dir: str, warehouse: Warehouse) -> None:
    """Write and register every table in ``TABLE_LAYERS`` using the warehouse's location, format and database.

    Quality checks do not block publishing. Catalog entries for the merged and live tables update with each batch.
    """
    spark = warehouse.spark

    def publish_layers() -> None:
        bronze = warehouse.publish(
            _BRONZE,
            read_source(spark, data_dir, _BRONZE),
            description="The export, as loaded.",
        )
        publish_models(
            CARD_STAR,
            publish_silver(_SILVER, build_silver(bronze, "card"), "card", warehouse),
            warehouse,
        )

    revenue_stream = live_revenue(load_live_records(spark, data_dir), warehouse, _LIVE)
    merge_task = partial(fact_merge_upsert, spark, data_dir, warehouse, name=_MERGED)
    run_concurrently(spark, [publish_layers, merge_task, revenue_stream.catch_up])


def build_data_dictionary(
    spark: SparkSession, database: str, table_layers: Mapping[str, str]
) -> DataFrame:
    """Return each column's position, type, row count and null count for the catalog tables in ``table_layers``."""

    def profile_table(name: str) -> DataFrame:
        table = spark.table(f"{database}.{name}")
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(sql_name(column))).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        ]
        metadata_cols = [
            F.lit(table_layers[name]).alias("layer"),
            F.lit(name).alias("table_name"),
        ]
        return table.agg(F.array(*column_stats).alias("columns")).select(
            *metadata_cols, F.inline("columns")
        )

    return union_all(map(profile_table, table_layers))


def warehouse_catalog_publish(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Publish all layers, the merged fact and live revenue to the catalog; return a new session's data dictionary."""
    warehouse = Warehouse.at(spark, target).named()
    publish_warehouse(data_dir, warehouse)
    data_dictionary = build_data_dictionary(
        spark.newSession(), warehouse.database, TABLE_LAYERS
    )
    # Only one row per column is collected from the new session into the caller's session.
    return create_literal_df(spark, data_dictionary.collect(), data_dictionary.schema)
