"""Streaming ingestion into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.operators.dedup import filter_not_null
from tapmart.plans.bronze import Bronze
from tapmart.plans.silver import (
    PAIRED_COLUMNS,
    fill_missing_values,
    learn_peers,
    load_records,
    with_integer_fare,
)
from tapmart.sources.landing import drop_headers, stream_landing
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse
from tapmart.streaming.live import LiveTable, load_live_records
from tapmart.streaming.repeats import deduplicate_with_counts, with_new_key_markers


def live_bronze(
    landing: str, warehouse: Warehouse, file_name: Column | None = None
) -> LiveTable:
    """Append each CSV file that lands under ``landing`` to bronze and its quarantine table, exactly once."""
    bronze = Bronze(warehouse)
    if bronze.table.was_replaced():
        raise ValueError(
            f"{bronze.table.path} was loaded in full; a stream would add the same files again"
        )
    lines_df = stream_landing(warehouse.spark, landing, file_name)
    return LiveTable(
        bronze.table,
        lines_df,
        lambda batch_df, batch_id: bronze.append(drop_headers(batch_df), batch_id),
    )


def ingest_new_files(
    landing: str, warehouse: Warehouse, file_name: Column | None = None
) -> DataFrame:
    """Ingest files that have landed since the last call and return the line counts for all files so far."""
    live_bronze(landing, warehouse, file_name).catch_up()
    return Bronze(warehouse).ledger()


def live_silver(
    feed: DataFrame, reference_df: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Deduplicate the feed into silver, imputing from ``reference_df`` and quarantining records with no card ID."""
    peers = learn_peers(reference_df, match_nulls=False)

    def clean_records(df: DataFrame) -> DataFrame:
        return fill_missing_values(
            with_integer_fare(filter_not_null(df, "card_id")), peers
        )

    silver_table = warehouse.table("silver_live", schema=clean_records(feed).schema)
    quarantine_table = warehouse.table("silver_live_quarantine")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_df = materialize(
            deduplicate_with_counts(batch_df, "feed_id")
            .where("is_new")
            .drop("copies", "is_new")
        )
        silver_table.append(clean_records(new_df), batch_id)
        quarantine_table.append(new_df.where(F.col("card_id").isNull()), batch_id)

    return LiveTable(
        silver_table, with_new_key_markers(feed, "feed_id"), write_batch, "update"
    )


def stream_silver_cleaning(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Clean feed records as they arrive, imputing missing IDs and names from existing bronze records."""
    silver = live_silver(
        load_live_records(spark, data_dir),
        load_records(spark, data_dir),
        Warehouse.at(spark, target),
    )
    return silver.catch_up().select(
        "feed_id",
        "transaction_id",
        "card_id",
        "payment_amount",
        *PAIRED_COLUMNS,
        "tap_in_timestamp",
        "tap_out_timestamp",
    )
