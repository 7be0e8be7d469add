"""Live tables that track each trip across its partial, complete and corrected records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.times import minutes_interval
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.merge import add_deltas_to_totals, get_new_or_updated_records
from tapmart.operators.reshape import unpivot_roles
from tapmart.plans.incremental import VERSION_COLUMNS, TRIP_KEY, facts_from_feed
from tapmart.plans.silver import with_integer_fare
from tapmart.schemas import DATE, LONG, TEXT, struct_of
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, View, Warehouse
from tapmart.streaming.live import LiveTable, load_live_records

_TRIP_STATE_COLUMNS = (
    "card_id",
    "tap_in_id",
    "tap_out_id",
    "tap_in_timestamp",
    "tap_out_timestamp",
    "payment_amount",
)
_REVENUE_KEY = ("date_key", "corridor_id")
_REVENUE_SCHEMA = struct_of(date_key=DATE, corridor_id=TEXT, trips=LONG, revenue=LONG)


def live_trips(feed: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Upsert the latest record for each trip; records with a tap-out take precedence over those without."""
    records_df = with_integer_fare(filter_not_null(feed, "transaction_id", "card_id"))
    ranking_struct = F.struct(
        F.col("tap_out_timestamp").isNotNull().alias("is_complete"),
        *VERSION_COLUMNS,
        *_TRIP_STATE_COLUMNS,
    )
    latest_df = records_df.groupBy(*TRIP_KEY).agg(F.max(ranking_struct).alias("winner"))
    trips_df = latest_df.select(
        *TRIP_KEY,
        *[
            f"winner.{name}"
            for name in ("feed_id", *_TRIP_STATE_COLUMNS, "is_complete")
        ],
    )
    table = warehouse.table("trips_live", TRIP_KEY, trips_df.schema)
    return LiveTable(table, trips_df, table.upsert, "update")


def live_unclosed_trips(
    feed: DataFrame, warehouse: Warehouse, grace_minutes: int = 120
) -> LiveTable:
    """Track trips with an open record and a late or missing tap-out; an on-time tap-out deletes the trip's row."""
    is_open = F.col("tap_out_timestamp").isNull()
    received_at = F.col("received_at")
    arrival_times_df = (
        filter_not_null(feed, "transaction_id")
        .groupBy(*TRIP_KEY)
        .agg(
            F.min(F.when(is_open, received_at)).alias("opened_at"),
            F.min(F.when(~is_open, received_at)).alias("closed_at"),
        )
    )
    is_late = F.col("closed_at") > F.col("opened_at") + minutes_interval(grace_minutes)
    status = F.when(F.col("closed_at").isNull(), "never_closed").when(
        is_late, "closed_late"
    )
    trips_df = filter_not_null(arrival_times_df, "opened_at").withColumn(
        "status", status
    )
    table = warehouse.table("unclosed_trips", TRIP_KEY, trips_df.schema)
    return LiveTable(
        table,
        trips_df,
        partial(table.upsert, delete_where=F.col("status").isNull()),
        "update",
    )


def live_revenue(
    feed: DataFrame, warehouse: Warehouse, name: str = "revenue_live"
) -> LiveTable:
    """Aggregate trips and revenue per date and corridor, retracting a trip's previous values when it is updated.

    A second table stores the version of each trip that is currently included in the totals.
    """
    facts_df = facts_from_feed(feed).select(
        *TRIP_KEY, *_REVENUE_KEY, "payment_amount", *VERSION_COLUMNS
    )
    trips_table = warehouse.table(f"{name}_trips", TRIP_KEY, facts_df.schema)
    view = View(
        name,
        "The feed's trips and revenue per date and corridor, kept current by a stream.",
    )
    revenue_table = warehouse.table(name, _REVENUE_KEY, _REVENUE_SCHEMA, views=[view])
    deltas = [
        {
            **{key: f"{prefix}{key}" for key in _REVENUE_KEY},
            "trips": F.lit(sign),
            "revenue": F.col(f"{prefix}payment_amount").cast("long") * sign,
        }
        for prefix, sign in (("", 1), ("stored.", -1))
    ]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        changes_df = materialize(
            get_new_or_updated_records(batch_df, trips_table, VERSION_COLUMNS)
        )
        totals_df = add_deltas_to_totals(
            filter_not_null(unpivot_roles(changes_df, deltas), "date_key"),
            revenue_table,
        )
        # Write revenue first, so a retry after a failure between the two upserts computes the same changes.
        revenue_table.upsert(totals_df, batch_id, delete_where=F.col("trips") == 0)
        trips_table.upsert(changes_df.drop("stored"), batch_id)

    return LiveTable(revenue_table, facts_df, write_batch)


def stream_trip_upsert(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Maintain a live trips table in which a late partial record never overwrites a completed trip."""
    return live_trips(
        load_live_records(spark, data_dir), Warehouse.at(spark, target)
    ).catch_up()


def stream_unclosed_trips(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report trips whose tap-out does not arrive within two hours of their first open record."""
    return live_unclosed_trips(
        load_live_records(spark, data_dir), Warehouse.at(spark, target)
    ).catch_up()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Maintain live daily revenue per corridor, counting each trip once and applying its corrections."""
    return live_revenue(
        load_live_records(spark, data_dir), Warehouse.at(spark, target)
    ).catch_up()
