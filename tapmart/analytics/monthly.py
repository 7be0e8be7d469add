"""Monthly corridor report, computed solely from the stored trip star schema."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.analytics.dashboards import aggregate_revenue, count_station_taps
from tapmart.functions.columns import most_frequent, sum_if
from tapmart.functions.times import is_weekend, month_start
from tapmart.operators.reshape import join_dimension
from tapmart.plans.gold import STAR_COLUMNS, publish_models
from tapmart.plans.silver import PrebuiltSource, load_silver
from tapmart.schemas import UNKNOWN_ID
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

_TABLES = _FACT, _CORRIDORS, _STATIONS = (
    "fct_trip",
    "dim_corridor",
    "dim_station_geographic",
)
_KEYS = ["month_start", "corridor_id"]


def build_monthly_report(warehouse: Warehouse, month: date | None = None) -> DataFrame:
    """Report each known corridor's trips, revenue, top revenue date, busiest stop and rank, sorted by month and rank.

    If ``month`` is set, return only that month and read only the files for it and the previous month.
    """
    fact = (
        warehouse.table(_FACT)
        .read(partial(_is_required_period, month))
        .where(F.col("corridor_id") != UNKNOWN_ID)
    )
    fact = fact.withColumn("month_start", month_start("date_key"))
    totals = (
        aggregate_revenue(fact, *_KEYS, "date_key")
        .groupBy(_KEYS)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            sum_if(is_weekend("date_key"), "revenue").alias("weekend_revenue"),
            most_frequent("date_key", "revenue").alias("best_date"),
        )
    )
    top_station = most_frequent("station_id", "taps").alias("busiest_station_id")
    report = _rank_corridors(totals).join(
        count_station_taps(fact, *_KEYS).groupBy(_KEYS).agg(top_station), _KEYS, "left"
    )

    corridors = warehouse.table(_CORRIDORS).read()
    stations = warehouse.table(_STATIONS).read()
    report = join_dimension(
        report,
        corridors,
        "corridor_id",
        "corridor_id",
        {"corridor_name": "corridor_name"},
    )
    station_aliases = {"station_name": "busiest_station_name"}
    report = join_dimension(
        report, stations, "busiest_station_id", "station_id", station_aliases
    ).select(
        "month_start",
        "rank_no",
        "corridor_id",
        "corridor_name",
        "trips",
        "revenue",
        "weekend_revenue",
        "best_date",
        "busiest_station_id",
        "busiest_station_name",
        "previous_rank",
    )
    filtered = (
        report.where(F.col("month_start") == month.replace(day=1)) if month else report
    )
    return filtered.orderBy("month_start", "rank_no")


def _is_required_period(month: date | None, period: Column) -> Column:
    return (
        F.lit(month.replace(day=1)).isin(period, F.add_months(period, 1))
        if month
        else period.isNotNull()
    )


def _rank_corridors(totals: DataFrame) -> DataFrame:
    """Add current and previous month ranks by trip count. Window partitions hold one row per corridor or month."""
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.desc("trips"), "corridor_id")
    )
    lagged = F.lag(F.struct("month_start", "rank_no")).over(
        Window.partitionBy("corridor_id").orderBy("month_start")
    )
    previous_rank = F.when(
        F.add_months(lagged["month_start"], 1) == F.col("month_start"),
        lagged["rank_no"],
    )
    return totals.withColumn("rank_no", rank).withColumn("previous_rank", previous_rank)


def monthly_report_from_gold(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Return the corridor report for all months, building the trip star schema first if needed."""
    if isinstance(data_dir, PrebuiltSource):
        return build_monthly_report(data_dir.warehouse)
    warehouse = Warehouse.at(spark, target)
    publish_models(
        _TABLES,
        materialize(load_silver(spark, data_dir, "transaction", STAR_COLUMNS)),
        warehouse,
    )
    return build_monthly_report(warehouse)
