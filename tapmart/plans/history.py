"""SCD Type 2 dimensions for cards and corridors, and point-in-time fare settlement from card history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import most_frequent
from tapmart.functions.times import date_of, week_start
from tapmart.operators.as_of import join_as_of
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.merge import get_latest_records
from tapmart.operators.ordered import OrderedRows, following, previous, sum_before
from tapmart.plans.silver import load_records, load_trips
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

TRACKED_COLUMNS = ("card_bank_name", "customer_gender", "customer_birthdate")
_MIN_SHARE_OF_WEEK = 0.1


def build_scd2_versions(
    snapshots: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse one row per key and ``time_col`` into SCD Type 2 versions, one per period of unchanged ``tracked_cols``."""
    attributes = F.struct(*tracked_cols)
    versions = (
        OrderedRows.of(
            snapshots.select(key, time_col, *tracked_cols), [key], [time_col]
        )
        .with_measures(before=previous(attributes))
        .where(~attributes.eqNullSafe(F.col("before")))
        .with_measures(
            earlier_versions=sum_before(F.lit(1)), valid_to=following(time_col)
        )
    )
    return versions.rows().select(
        key,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def build_card_versions(card_register: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each card's bank, gender and birth year; the last record wins timestamp ties."""
    deduplicated = get_latest_records(
        filter_not_null(card_register, "card_id"),
        ["card_id", "updated_at"],
        ["record_id"],
    )
    return build_scd2_versions(deduplicated, "card_id", "updated_at", TRACKED_COLUMNS)


def aggregate_corridor_weeks(records: DataFrame) -> DataFrame:
    """Return the most frequent name per corridor and week, with its ``taps`` count and an ``is_supported`` flag.

    A week is supported if it has at least 10% of a typical week's taps, both on the corridor and network-wide.
    Card readers with incorrect clocks date a few taps far in the past, and these must not be treated as a name
    change. The typical week is the tap-weighted mean of the weekly counts, which is robust to such outliers.
    """
    valid_records = filter_not_null(
        records, "card_id", "corridor_id", "corridor_name", "tap_in_timestamp"
    )
    name_counts = valid_records.groupBy(
        "corridor_id", week_start("tap_in_timestamp").alias("week"), "corridor_name"
    ).count()
    top_name_aggs = [
        most_frequent("corridor_name", "count").alias("corridor_name"),
        F.max("count").alias("taps"),
    ]
    corridor_weeks = materialize(
        name_counts.groupBy("corridor_id", "week").agg(*top_name_aggs)
    )

    min_taps = (_MIN_SHARE_OF_WEEK * F.sum(F.pow("taps", 2)) / F.sum("taps")).alias(
        "needed"
    )
    network_weeks = corridor_weeks.groupBy("week").agg(F.sum("taps").alias("taps"))
    service_flags = network_weeks.select(
        "week",
        (F.col("taps") >= network_weeks.select(min_taps).scalar()).alias("in_service"),
    )
    joined = corridor_weeks.join(
        corridor_weeks.groupBy("corridor_id").agg(min_taps), "corridor_id"
    ).join(service_flags, "week")
    return joined.select(
        *corridor_weeks.columns, F.expr("in_service AND taps >= needed AS is_supported")
    )


def build_corridor_versions(corridor_weeks: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each corridor's name from the supported weeks of ``aggregate_corridor_weeks``."""
    return build_scd2_versions(
        corridor_weeks.where("is_supported"), "corridor_id", "week", ["corridor_name"]
    )


def compute_settlement(trips: DataFrame, card_register: DataFrame) -> DataFrame:
    """Aggregate trips and fares by date and by the card's registered bank as of tap-in.

    A trip is disputed if the card reader recorded a different bank.
    """
    taps = filter_not_null(trips, "tap_in_timestamp").select(
        "card_id",
        F.col("tap_in_timestamp").alias("at"),
        F.hash("transaction_id").cast("long").alias("serial"),
        "card_bank_name",
        "payment_amount",
    )
    bank_history = filter_not_null(card_register, "card_id").selectExpr(
        "card_id",
        "updated_at AS at",
        "record_id AS serial",
        "card_bank_name AS bank_name",
    )
    return (
        join_as_of(taps, bank_history, "card_id", "at", "serial")
        .groupBy(date_of("at").alias("date_key"), "bank_name")
        .agg(
            F.count("*").alias("trips"),
            F.sum("payment_amount").alias("revenue"),
            F.count_if(F.col("card_bank_name") != F.col("bank_name")).alias(
                "disputed_trips"
            ),
        )
    )


def card_history(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Rebuild the SCD Type 2 card dimension from the change log."""
    card_register = load_records(spark, data_dir, "card_register")
    return Warehouse.at(spark, target).publish(
        "dim_card_history", build_card_versions(card_register)
    )


def corridor_name_history(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Rebuild the SCD Type 2 dimension of corridor names and publish the weeks excluded for low tap volume."""
    warehouse = Warehouse.at(spark, target)
    corridor_weeks = aggregate_corridor_weeks(load_records(spark, data_dir))
    warehouse.publish(
        "corridor_unsupported_weeks",
        corridor_weeks.where("NOT is_supported").drop("is_supported"),
    )
    return warehouse.publish(
        "dim_corridor_history", build_corridor_versions(corridor_weeks)
    )


def bank_settlement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fares by the bank that held the card at the time of the trip."""
    return compute_settlement(
        load_trips(spark, data_dir), load_records(spark, data_dir, "card_register")
    )
