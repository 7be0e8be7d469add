"""Incremental table updates from the feed, writing only changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.analytics.dashboards import compute_daily_revenue
from tapmart.functions.columns import zero_if_null
from tapmart.operators.dedup import distinct_non_null, filter_not_null
from tapmart.operators.merge import (
    get_latest_records,
    get_new_or_updated_records,
    join_existing_rows,
)
from tapmart.operators.reshape import union_all
from tapmart.operators.sizing import broadcast_if_small
from tapmart.plans.gold import Model, card_dimension, station_dimension, with_date_key
from tapmart.plans.silver import load_records, load_trips, with_integer_fare
from tapmart.schemas import DATE, INT, LONG, TEXT, TIME, UNKNOWN_ID, struct_of
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Table, Target, View, Warehouse

TRIP_KEY = ("transaction_id",)
# These determine a trip's latest version. Both are null for exported trips, so any feed record takes precedence.
VERSION_COLUMNS = ("received_at", "feed_id")
MERGED_FACT_SCHEMA = struct_of(
    transaction_id=TEXT,
    card_id=LONG,
    date_key=DATE,
    corridor_id=TEXT,
    tap_in_id=TEXT,
    tap_out_id=TEXT,
    payment_amount=INT,
    feed_id=LONG,
    received_at=TIME,
)


def facts_from_export(trips: DataFrame) -> DataFrame:
    """Convert exported trips to the merged fact schema."""
    return _to_fact_rows(
        trips.withColumns(
            {
                name: F.lit(None).cast(MERGED_FACT_SCHEMA[name].dataType)
                for name in VERSION_COLUMNS
            }
        )
    )


def facts_from_feed(feed: DataFrame) -> DataFrame:
    """Convert feed records that have a transaction id and a card id to the merged fact schema."""
    return _to_fact_rows(
        with_integer_fare(filter_not_null(feed, "transaction_id", "card_id"))
    )


def _to_fact_rows(trips: DataFrame) -> DataFrame:
    # Don't impute from peer records here: the result would depend on arrival order.
    foreign_keys = {
        name: F.coalesce(name, F.lit(UNKNOWN_ID))
        for name in ("corridor_id", "tap_in_id", "tap_out_id")
    }
    return (
        with_date_key(trips).withColumns(foreign_keys).select(*MERGED_FACT_SCHEMA.names)
    )


def merge_facts(
    fact_table: Table, feed: DataFrame, export_folders: Sequence[str] = ()
) -> None:
    """Upsert a batch of feed records into the fact table. Batches may be replayed or arrive out of order.

    A record with an arrival time supersedes any exported trip, so a batch of such records can skip
    ``export_folders``, which contain only exported trips.
    """
    fact_table.upsert(
        get_new_or_updated_records(
            facts_from_feed(feed), fact_table, VERSION_COLUMNS, skip=export_folders
        ).drop("stored")
    )


def split_by_arrival_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into ``num_batches`` equal-length intervals of arrival time."""
    arrival_micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    min_arrival, max_arrival = feed.agg(
        zero_if_null(F.min(arrival_micros)), zero_if_null(F.max(arrival_micros))
    ).first()
    interval = (max_arrival - min_arrival) // num_batches + 1
    return [
        feed.where(arrival_micros.between(start, start + interval - 1))
        for start in range(min_arrival, max_arrival + 1, interval)
    ]


def merge_dimension(dimension: Table, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, keeping the maximum value seen for each attribute to match a full rebuild.

    Returns the rows written, whose ``merge_action`` is 'inserted' or 'updated'.
    """
    attributes = [column for column in updates.columns if column not in dimension.keys]
    merged_cols = {name: F.greatest(name, f"stored.{name}") for name in attributes}
    has_changed = F.struct(*attributes) != F.struct(
        *[f"stored.{name}" for name in attributes]
    )
    action = F.when(F.col("stored").isNull(), "inserted").when(has_changed, "updated")
    joined = join_existing_rows(updates, dimension).withColumns(merged_cols)
    changes = materialize(
        filter_not_null(
            joined.withColumn("merge_action", action).drop("stored"), "merge_action"
        )
    )
    dimension.upsert(changes.drop("merge_action"))
    return changes


def recorded_stations(records: DataFrame) -> DataFrame:
    """Build the merged fact table's station dimension from all records with a card id, without peer imputation."""
    return station_dimension(
        filter_not_null(records, "card_id").fillna(
            UNKNOWN_ID, ["tap_in_id", "tap_out_id"]
        )
    )


def restate_revenue(
    revenue_table: Table, published_trips: DataFrame, feed: DataFrame
) -> DataFrame:
    """Restate stored daily revenue by applying the corrections in ``feed`` to ``published_trips``.

    Only dates found in any version of a corrected trip are recomputed, so store the trips partitioned by date.
    Dates whose metrics changed are upserted or deleted, and returned with their old and new values. The new
    values are totals rather than deltas, so the restatement is idempotent.
    """
    feed_facts = facts_from_feed(feed)
    join_keys = list(TRIP_KEY)
    corrections = materialize(
        get_latest_records(feed_facts, join_keys, VERSION_COLUMNS).select(
            *published_trips.columns
        )
    )
    corrected_keys = broadcast_if_small(corrections.select(*join_keys))
    affected_dates = (
        published_trips.join(corrected_keys, join_keys, "left_semi")
        .select("date_key")
        .union(feed_facts.select("date_key"))
    )
    is_affected = F.col("date_key").isin(
        [day for (day,) in distinct_non_null(affected_dates, "date_key").collect()]
    )
    current_trips = (
        published_trips.where(is_affected)
        .join(corrected_keys, join_keys, "left_anti")
        .unionByName(corrections)
    )
    metric_cols = ("old_trips", "new_trips", "old_revenue", "new_revenue")
    snapshots = [
        revenue_table.read()
        .where(is_affected)
        .withColumnsRenamed({"trips": "old_trips", "revenue": "old_revenue"}),
        compute_daily_revenue(current_trips).withColumnsRenamed(
            {"trips": "new_trips", "revenue": "new_revenue"}
        ),
    ]
    comparison = (
        union_all(snapshots)
        .groupBy("date_key")
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in metric_cols])
    )
    changes = materialize(
        comparison.where("old_trips <> new_trips OR old_revenue <> new_revenue")
    )
    restated = changes.selectExpr(
        "date_key", "new_trips AS trips", "new_revenue AS revenue"
    )
    revenue_table.upsert(restated, delete_where=F.col("trips") == 0)
    return changes


def fact_merge_upsert(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    batches: int = 2,
    name: str = "fct_trip_merged",
) -> DataFrame:
    """Store the exported trips, then upsert the feed's new trips, late-arriving trips and corrections in batches."""
    view_cols = [
        column for column in MERGED_FACT_SCHEMA.names if column != "received_at"
    ]
    view = View(
        name,
        "One row per trip: the export's, or the feed's latest delivery of it.",
        view_cols,
    )
    fact_table = Warehouse.at(spark, target).table(name, TRIP_KEY, views=[view])
    fact_table.replace(facts_from_export(load_trips(spark, data_dir)))
    export_folders = fact_table.folders()
    for batch in split_by_arrival_time(
        load_records(spark, data_dir, "trip_feed"), batches
    ):
        merge_facts(fact_table, batch, export_folders)
    return fact_table.read().select(*view_cols)


def dim_cards_merge(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Store the exported cards, upsert the feed's cards, and return each card with its ``merge_action``."""
    cards = Warehouse.at(spark, target).table("dim_cards_merged", ["card_id"])
    return _build_and_merge(cards, card_dimension, data_dir)


def dim_station_merge(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Store the exported stations and upsert the feed's, preserving referential integrity for merged trips."""
    stations = Warehouse.at(spark, target).table("dim_station_merged", ["station_id"])
    return _build_and_merge(stations, recorded_stations, data_dir)


def daily_revenue_restatement(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Publish daily revenue from the export, then restate the dates that the feed changes."""
    trips = facts_from_export(load_trips(spark, data_dir)).select(
        "transaction_id", "date_key", "payment_amount"
    )
    warehouse = Warehouse.at(spark, target)
    trips = warehouse.table("revenue_trips", partition_by=["date_key"]).replace(
        trips.hint("rebalance", "date_key")
    )
    revenue_table = warehouse.table("daily_revenue", ["date_key"])
    revenue_table.replace(compute_daily_revenue(trips))
    return restate_revenue(
        revenue_table, trips, load_records(spark, data_dir, "trip_feed")
    )


def _build_and_merge(dimension: Table, model: Model, data_dir: str) -> DataFrame:
    spark = dimension.spark
    keys = list(dimension.keys)
    dimension.replace(model(load_records(spark, data_dir)))
    changes = merge_dimension(
        dimension, model(load_records(spark, data_dir, "trip_feed"))
    )
    actions = changes.select(*keys, "merge_action")
    return (
        dimension.read()
        .join(actions, keys, "left")
        .fillna({"merge_action": "unchanged"})
    )
