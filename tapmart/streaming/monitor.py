"""Data quality checks on the live feed, reported by arrival hour. Failed checks never stop the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import any_of
from tapmart.functions.times import hour_start, minutes_interval
from tapmart.operators.dedup import distinct_join_keys, filter_not_null
from tapmart.operators.merge import add_deltas_to_totals
from tapmart.schemas import GENDERS, LONG, TAP_ROLES, TEXT, TIME, struct_of
from tapmart.sources.catalog import read_source
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse
from tapmart.streaming.live import LiveTable, load_live_records
from tapmart.streaming.repeats import deduplicate_with_counts, with_new_key_markers

LATE_AFTER_MINUTES = 24 * 60

_ERROR_FLAGS = ("null_transaction", "null_card")
_WARNING_FLAGS = ("bad_gender", "unknown_stop")
_FLAGS = (*_ERROR_FLAGS, *_WARNING_FLAGS, "late_records")
_REPORT_SCHEMA = struct_of(
    hour_start=TIME,
    **dict.fromkeys(("records", "redeliveries", *_FLAGS), LONG),
    status=TEXT,
)


def add_quality_flags(df: DataFrame, stop_register_df: DataFrame) -> DataFrame:
    """Add a boolean failure flag for each quality check, plus a flag for late arrival."""
    joined_df = df
    for role in TAP_ROLES:
        stop_ids_df = distinct_join_keys(stop_register_df, "stop_id").toDF(
            f"listed_{role}"
        )
        joined_df = joined_df.join(
            stop_ids_df, F.col(f"{role}_id") == F.col(f"listed_{role}"), "left"
        )
    flags = {
        "null_transaction": F.isnull("transaction_id"),
        "null_card": F.isnull("card_id"),
        "bad_gender": ~F.col("customer_gender").isin(*GENDERS),
        "unknown_stop": any_of(
            F.isnotnull(f"{role}_id") & F.isnull(f"listed_{role}") for role in TAP_ROLES
        ),
        "late_records": F.col("received_at")
        > F.col("tap_in_timestamp") + minutes_interval(LATE_AFTER_MINUTES),
    }
    return joined_df.select(
        *df.columns,
        *[flag.eqNullSafe(True).alias(name) for name, flag in flags.items()],
    )


def live_quality_report(
    feed: DataFrame, stop_register_df: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Maintain the hourly quality report and append each failing record once to ``feed_check_failures``."""
    report_table = warehouse.table("feed_quality_live", ["hour_start"], _REPORT_SCHEMA)
    failures_table = warehouse.table("feed_check_failures")
    is_new_failure = F.col("is_new") & any_of(map(F.col, _ERROR_FLAGS + _WARNING_FLAGS))

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        flagged_df = add_quality_flags(
            deduplicate_with_counts(batch_df, "feed_id"), stop_register_df
        )
        failed_record = F.when(
            is_new_failure, F.expr("struct(* EXCEPT (copies, is_new))")
        ).alias("failure")
        results_df = materialize(
            flagged_df.select("received_at", "copies", "is_new", *_FLAGS, failed_record)
        )
        failures_table.append(
            filter_not_null(results_df, "failure").select("failure.*"), batch_id
        )
        report_table.upsert(
            _with_status(
                add_deltas_to_totals(_aggregate_hourly(results_df), report_table)
            ),
            batch_id,
        )

    return LiveTable(
        report_table, with_new_key_markers(feed, "feed_id"), write_batch, "update"
    )


def _aggregate_hourly(results_df: DataFrame) -> DataFrame:
    new_record_count = F.count_if("is_new")
    return results_df.groupBy(hour_start("received_at").alias("hour_start")).agg(
        new_record_count.alias("records"),
        (F.sum("copies") - new_record_count).alias("redeliveries"),
        *[F.count_if(F.col("is_new") & F.col(flag)).alias(flag) for flag in _FLAGS],
    )


def _with_status(hourly_df: DataFrame) -> DataFrame:
    has_error, has_warning = (
        any_of(F.col(name) > 0 for name in flags)
        for flags in (_ERROR_FLAGS, _WARNING_FLAGS)
    )
    return hourly_df.withColumn(
        "status", F.when(has_error, "error").when(has_warning, "warn").otherwise("pass")
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report the feed's check failures, redeliveries and late records by arrival hour."""
    feed = load_live_records(spark, data_dir)
    stop_register_df = read_source(spark, data_dir, "stop_register")
    return live_quality_report(
        feed, stop_register_df, Warehouse.at(spark, target)
    ).catch_up()
