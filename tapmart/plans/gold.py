"""Gold layer: star schema dimension and fact tables, each derived from silver.

There are two star schemas. The *card* star is built from silver with one row per card, and its station
dimension includes a corridor. The *trip* star is built from silver with one row per transaction; it has
a separate corridor dimension and a purely geographic station dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.times import date_of, is_weekend, month_start
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.reshape import (
    conform,
    conform_repeated,
    join_dimension,
    unpivot_roles,
)
from tapmart.plans.silver import PrebuiltSource, load_silver, load_trips
from tapmart.schemas import TAP_ROLES, UNKNOWN_ID, UNKNOWN_STATION
from tapmart.session import run_concurrently
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

Model = Callable[[DataFrame], DataFrame]

# The silver columns that the models read.
CARD_COLUMNS = ("card_id", "card_bank_name", "customer_birthdate")
CORRIDOR_COLUMNS = ("corridor_id", "corridor_name")
STATION_COLUMNS = tuple(
    f"{role}_{attr}"
    for role in TAP_ROLES
    for attr in ("id", "name", "latitude", "longitude")
)
TIME_COLUMNS = ("tap_in_timestamp", "tap_out_timestamp")
FACT_COLUMNS = (
    "transaction_id",
    "card_id",
    "customer_gender",
    "payment_amount",
    "tap_in_timestamp",
    "tap_in_id",
    "tap_out_id",
)
TRIP_FACT_COLUMNS = (*FACT_COLUMNS, "corridor_id")
STAR_COLUMNS = tuple(
    dict.fromkeys(
        FACT_COLUMNS + CARD_COLUMNS + CORRIDOR_COLUMNS + STATION_COLUMNS + TIME_COLUMNS
    )
)


def card_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per card, taking the maximum bank name and birth year."""
    return conform(silver, "card_id", ["card_bank_name", "customer_birthdate"])


def corridor_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per corridor, taking the maximum name."""
    return conform_repeated(silver, "corridor_id", ["corridor_name"])


def station_dimension(silver: DataFrame, with_corridor: bool = False) -> DataFrame:
    """Build one row per tap-in or tap-out station; the unknown station gets a fixed name."""
    corridor_cols = CORRIDOR_COLUMNS if with_corridor else ()
    roles = [
        {
            f"station_{attr}": f"{role}_{attr}"
            for attr in ("id", "name", "latitude", "longitude")
        }
        for role in TAP_ROLES
    ]
    attributes = [
        "station_name",
        *corridor_cols,
        "station_latitude",
        "station_longitude",
    ]
    stations = conform_repeated(
        unpivot_roles(silver, roles, keep=corridor_cols), "station_id", attributes
    )
    station_name = F.when(F.col("station_id") == UNKNOWN_ID, UNKNOWN_STATION).otherwise(
        F.col("station_name")
    )
    return stations.withColumn("station_name", station_name)


def station_dimension_with_corridor(silver: DataFrame) -> DataFrame:
    """Build the station dimension with each station's maximum corridor id and name."""
    return station_dimension(silver, with_corridor=True)


def date_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per distinct tap-in or tap-out date, without filling gaps."""
    dates = unpivot_roles(
        silver, [{"date_key": date_of(column)} for column in TIME_COLUMNS]
    )
    return (
        filter_not_null(dates, "date_key")
        .distinct()
        .select(
            "date_key",
            F.year("date_key").alias("year"),
            F.month("date_key").alias("month"),
            F.dayofmonth("date_key").alias("day"),
            F.date_format("date_key", "EEEE").alias("day_name"),
            is_weekend("date_key").alias("is_weekend"),
        )
    )


def transaction_fact(silver: DataFrame) -> DataFrame:
    """Return the silver rows that have a transaction id, with their fare, tap-in date and station keys."""
    return with_date_key(filter_not_null(silver, "transaction_id")).select(
        "transaction_id",
        "card_id",
        "customer_gender",
        "payment_amount",
        "date_key",
        "tap_in_id",
        "tap_out_id",
    )


def trip_fact(silver: DataFrame) -> DataFrame:
    """Build the transaction fact table with an additional corridor key."""
    return with_date_key(filter_not_null(silver, "transaction_id")).select(
        "transaction_id",
        "card_id",
        "date_key",
        "corridor_id",
        "tap_in_id",
        "tap_out_id",
        "customer_gender",
        "payment_amount",
    )


def with_date_key(trips: DataFrame) -> DataFrame:
    """Add the trip's tap-in date as ``date_key``."""
    return trips.withColumn("date_key", date_of("tap_in_timestamp"))


CARD_STAR: Mapping[str, Model] = {
    "dim_cards": card_dimension,
    "dim_station": station_dimension_with_corridor,
    "dim_date": date_dimension,
    "fct_transaction": transaction_fact,
}
TRIP_STAR: Mapping[str, Model] = {
    "dim_cards": card_dimension,
    "dim_station_geographic": station_dimension,
    "dim_corridor": corridor_dimension,
    "dim_date": date_dimension,
    "fct_trip": trip_fact,
}
TABLE_DESCRIPTIONS = {
    "dim_cards": "One row per card, with its bank and its holder's birth year.",
    "dim_station": "One row per station, with its position and one of its corridors.",
    "dim_station_geographic": "One row per station, with its name and position.",
    "dim_corridor": "One row per corridor, with its name.",
    "dim_date": "One row per date with a tap, with its weekday and weekend flag.",
    "fct_transaction": "Each card's first trip, with its fare, date and two stations.",
    "fct_trip": "One row per trip, with its fare, date, corridor and two stations.",
}


def publish_models(
    model_names: Collection[str], silver: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the models' tables concurrently from a materialized ``silver`` and return the stored tables."""
    write_tasks = [
        partial(publish_model, name, silver, warehouse) for name in model_names
    ]
    return dict(
        zip(model_names, run_concurrently(warehouse.spark, write_tasks), strict=True)
    )


def publish_model(name: str, silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite one table of either star schema. Fact tables are partitioned by month."""
    partition_expr = month_start("date_key") if name.startswith("fct_") else None
    return warehouse.publish(
        name,
        (CARD_STAR | TRIP_STAR)[name](silver),
        partition_expr,
        TABLE_DESCRIPTIONS[name],
    )


def load_fares(
    spark: SparkSession, data_dir: str, month: int | None = None
) -> DataFrame:
    """Load each trip's ``date_key`` and ``payment_amount``, optionally filtered to ``month`` of any year."""
    if isinstance(data_dir, PrebuiltSource):
        return data_dir.warehouse.table("fct_trip").read(
            month and (lambda period: F.month(period) == month)
        )
    fares = with_date_key(
        load_trips(spark, data_dir, ("tap_in_timestamp", "payment_amount"))
    )
    return fares.where(F.month("date_key") == month) if month else fares


def denormalize_trips(
    fact: DataFrame, dates: DataFrame, corridors: DataFrame, stations: DataFrame
) -> DataFrame:
    """Join the trip fact table to the date, corridor and station (tap-in and tap-out) dimensions."""
    joined = fact.select(
        "transaction_id",
        "date_key",
        "payment_amount",
        "corridor_id",
        "tap_in_id",
        "tap_out_id",
    )
    joined = join_dimension(
        joined, dates, "date_key", "date_key", {"is_weekend": "is_weekend"}
    )
    joined = join_dimension(
        joined,
        corridors,
        "corridor_id",
        "corridor_id",
        {"corridor_name": "corridor_name"},
    )
    for role in ("in", "out"):
        attributes = {
            "station_name": f"{role}_station_name",
            "station_latitude": f"{role}_latitude",
            "station_longitude": f"{role}_longitude",
        }
        joined = join_dimension(
            joined, stations, f"tap_{role}_id", "station_id", attributes
        )
    return joined.select(
        "transaction_id",
        "date_key",
        "is_weekend",
        "payment_amount",
        "corridor_id",
        "corridor_name",
        "tap_in_id",
        "in_station_name",
        "in_latitude",
        "in_longitude",
        "tap_out_id",
        "out_station_name",
        "out_latitude",
        "out_longitude",
    )


def dim_cards(spark: SparkSession, data_dir: str, target: Target = None) -> DataFrame:
    """Rebuild the card star's card dimension."""
    silver = load_silver(spark, data_dir, "card", CARD_COLUMNS)
    return publish_model("dim_cards", silver, Warehouse.at(spark, target))


def dim_station(spark: SparkSession, data_dir: str, target: Target = None) -> DataFrame:
    """Rebuild the card star's station dimension, which includes one corridor per station."""
    silver = load_silver(spark, data_dir, "card", STATION_COLUMNS + CORRIDOR_COLUMNS)
    return publish_model("dim_station", silver, Warehouse.at(spark, target))


def dim_date(spark: SparkSession, data_dir: str, target: Target = None) -> DataFrame:
    """Rebuild the card star's date dimension."""
    silver = load_silver(spark, data_dir, "card", TIME_COLUMNS)
    return publish_model("dim_date", silver, Warehouse.at(spark, target))


def fct_transaction(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Rebuild the card star's fact table, which contains each card's first trip."""
    silver = load_silver(spark, data_dir, "card", FACT_COLUMNS)
    return publish_model("fct_transaction", silver, Warehouse.at(spark, target))


def dim_corridor(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Rebuild the trip star's corridor dimension."""
    silver = load_silver(spark, data_dir, "transaction", CORRIDOR_COLUMNS)
    return publish_model("dim_corridor", silver, Warehouse.at(spark, target))


def dim_station_geographic(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Rebuild the trip star's station dimension."""
    silver = load_silver(spark, data_dir, "transaction", STATION_COLUMNS)
    return publish_model("dim_station_geographic", silver, Warehouse.at(spark, target))


def fct_trip(spark: SparkSession, data_dir: str, target: Target = None) -> DataFrame:
    """Rebuild the trip star's fact table, which contains every trip."""
    silver = load_silver(spark, data_dir, "transaction", TRIP_FACT_COLUMNS)
    return publish_model("fct_trip", silver, Warehouse.at(spark, target))


def trips_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per trip, so analysts can query without joins."""
    columns = (
        "transaction_id",
        "payment_amount",
        *CORRIDOR_COLUMNS,
        *STATION_COLUMNS,
        *TIME_COLUMNS,
    )
    silver = materialize(load_silver(spark, data_dir, "transaction", columns))
    models = (date_dimension, corridor_dimension, station_dimension)
    dimensions = run_concurrently(
        spark, [partial(materialize, model(silver)) for model in models]
    )
    return denormalize_trips(with_date_key(silver), *dimensions)
