"""Preview the changes a rebuild would make to the marts before overwriting them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.operators.compare import diff_snapshots
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.reshape import union_all
from tapmart.plans.gold import STAR_COLUMNS, publish_models
from tapmart.plans.silver import Grain, build_silver
from tapmart.session import run_concurrently
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Warehouse

# The marts of each star schema, mapped to their primary key column.
MART_KEYS: Mapping[Grain, Mapping[str, str]] = {
    "card": {
        "dim_cards": "card_id",
        "dim_station": "station_id",
        "dim_date": "date_key",
        "fct_transaction": "card_id",
    },
    "transaction": {
        "dim_cards": "card_id",
        "dim_station_geographic": "station_id",
        "dim_corridor": "corridor_id",
        "dim_date": "date_key",
        "fct_trip": "transaction_id",
    },
}


def build_marts(
    bronze: DataFrame, warehouse: Warehouse, grain: Grain = "card"
) -> dict[str, DataFrame]:
    """Overwrite a star schema's marts without running quality checks and return the stored tables."""
    return publish_models(
        MART_KEYS[grain],
        materialize(build_silver(bronze, grain, STAR_COLUMNS)),
        warehouse,
    )


def diff_rebuild(
    bronze: DataFrame, warehouse: Warehouse, grain: Grain = "card"
) -> DataFrame:
    """List each row of the warehouse's marts that a rebuild from ``bronze`` would insert, update or delete.

    The existing marts are not modified. The new build is written to the ``candidate`` subdirectory, and
    the ``old`` and ``new`` values of every changed row are written to ``<mart>_changes``.
    """
    spark = warehouse.spark
    candidates = build_marts(
        bronze,
        Warehouse(spark, f"{warehouse.location}/candidate", fmt=warehouse.fmt),
        grain,
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.size("changed_columns") > 0, "updated")
    )

    def diff_mart(mart: str, key: str) -> DataFrame:
        diff = diff_snapshots(warehouse.table(mart).read(), candidates[mart], key)
        changes = filter_not_null(
            diff.withColumn("change_type", change_type), "change_type"
        )
        return warehouse.publish(f"{mart}_changes", changes).select(
            F.lit(mart).alias("table_name"),
            F.col(key).cast("string").alias("row_key"),
            "change_type",
            F.array_join("changed_columns", ",").alias("changed_columns"),
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(diff_mart, *mart_and_key)
                for mart_and_key in MART_KEYS[grain].items()
            ],
        )
    )
