"""Streaming stop crowding counts and per-card sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.functions.times import date_of, floor_to_minutes, minutes_interval
from tapmart.operators.merge import add_deltas_to_totals
from tapmart.operators.reshape import unpivot_roles, union_all
from tapmart.schemas import LONG, TEXT, TIME, UNKNOWN_ID, struct_of
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Table, Target, Warehouse
from tapmart.streaming.live import LiveTable, adaptive_plans, load_live_records
from tapmart.streaming.repeats import deduplicate_stream

_CROWDING_SCHEMA = struct_of(station_id=TEXT, window_start=TIME, boardings=LONG)
_SESSIONS_SCHEMA = struct_of(card_id=LONG, first_tap=TIME, last_tap=TIME, taps=LONG)


def live_crowding(
    feed: DataFrame,
    warehouse: Warehouse,
    span: str = "15 minutes",
    step: str = "5 minutes",
) -> LiveTable:
    """Count boardings per known stop in sliding windows; a trip's duplicate, partial and complete records count once."""
    keys = ["station_id", "window_start"]
    table = warehouse.table(
        "stop_crowding_live", keys, _CROWDING_SCHEMA, period=date_of("window_start")
    )

    def write_batch(boardings_df: DataFrame, batch_id: str) -> None:
        windowed_df = boardings_df.select(
            "tap_in_id", F.window("tap_in_timestamp", span, step)
        )
        deltas_df = windowed_df.selectExpr(
            "tap_in_id AS station_id", "window.start AS window_start", "1L AS boardings"
        )
        table.upsert(add_deltas_to_totals(deltas_df, table), batch_id)

    valid_df = feed.where(F.col("tap_in_id") != UNKNOWN_ID)
    return LiveTable(
        table,
        deduplicate_stream(valid_df, "transaction_id", "tap_in_id", "tap_in_timestamp"),
        write_batch,
        "update",
    )


def live_sessions(
    feed: DataFrame, warehouse: Warehouse, gap_minutes: int = 60
) -> LiveTable:
    """Sessionize each card's tap-ins, starting a new session after a gap longer than ``gap_minutes``.

    Spark emits session windows only after a watermark closes them, so new taps are merged with the stored
    sessions instead. Sessions are visible immediately, and an arbitrarily late tap can still merge two of them.
    """
    # The rare session that extends past the next day goes to the null partition, which every batch reads.
    partition_date = F.when(
        F.datediff(date_of("last_tap"), date_of("first_tap")) <= 1, date_of("first_tap")
    )
    table = warehouse.table(
        "card_sessions_live",
        ["card_id", "first_tap"],
        _SESSIONS_SCHEMA,
        period=partition_date,
    )

    def write_batch(taps_df: DataFrame, batch_id: str) -> None:
        with adaptive_plans(taps_df, feed.sparkSession):
            table.upsert(
                compute_session_changes(taps_df, table, gap_minutes),
                batch_id,
                delete_where=F.col("taps") == 0,
            )

    return LiveTable(
        table,
        deduplicate_stream(feed, "card_id", "transaction_id", "tap_in_timestamp"),
        write_batch,
        "update",
    )


def compute_session_changes(
    taps_df: DataFrame, sessions_table: Table, gap_minutes: int
) -> DataFrame:
    """Return sessions started or extended by ``taps_df``, plus tombstones (0 taps) for stored ones merged into them.

    Taps in the same ``gap_minutes`` time bucket always share a session and are pre-aggregated. This limits
    skew: even the busiest card sends at most one new row per bucket to its task.
    """
    tap_time = F.col("tap_in_timestamp")
    buckets_df = taps_df.groupBy(
        "card_id", floor_to_minutes(tap_time, gap_minutes).alias("slot")
    ).agg(
        F.min(tap_time).alias("first_tap"),
        F.max(tap_time).alias("last_tap"),
        F.count("*").alias("taps"),
    )
    new_df = materialize(buckets_df.drop("slot"))
    earliest = F.col("first_tap") - minutes_interval(gap_minutes)
    latest = F.col("last_tap") + minutes_interval(gap_minutes)
    stored_df = sessions_table.lookup(
        new_df,
        ["card_id"],
        F.sequence(F.date_sub(date_of(earliest), 1), date_of(latest)),
    )
    intervals_df = union_all(
        [
            new_df.withColumn("is_new", F.lit(True)),
            stored_df.withColumn("is_new", F.lit(False)),
        ]
    )

    card_window = Window.partitionBy("card_id").orderBy("first_tap")
    previous_end = F.max("last_tap").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.col("first_tap") <= previous_end + minutes_interval(gap_minutes)
    ).eqNullSafe(True)
    sessionized_df = intervals_df.withColumn(
        "opens", F.when(~is_same_session, F.col("first_tap"))
    )
    sessionized_df = sessionized_df.withColumn(
        "session_start", F.max("opens").over(card_window)
    )

    is_superseded = ~F.col("is_new") & (F.col("first_tap") != F.col("session_start"))
    projections = [
        {"first_tap": "session_start", "taps": "taps", "changes": "is_new"},
        {
            "first_tap": "first_tap",
            "taps": F.lit(0).cast("long"),
            "changes": is_superseded,
        },
    ]
    return (
        unpivot_roles(sessionized_df, projections, keep=["card_id", "last_tap"])
        .groupBy("card_id", "first_tap")
        .agg(
            F.max("last_tap").alias("last_tap"),
            F.sum("taps").alias("taps"),
            F.bool_or("changes").alias("changes"),
        )
        .where("changes")
        .drop("changes")
    )


def stream_stop_crowding(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Count live boardings per stop in sliding 15-minute windows so that staff can respond to crowding."""
    return live_crowding(
        load_live_records(spark, data_dir), Warehouse.at(spark, target)
    ).catch_up()


def stream_card_sessions(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Group each card's live tap-ins into travel sessions, merging sessions when a late tap closes the gap."""
    return live_sessions(
        load_live_records(spark, data_dir), Warehouse.at(spark, target)
    ).catch_up()
