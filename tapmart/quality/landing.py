"""Data quality jobs for landed CSV files: reject reporting, type inference and lenient parsing.

These jobs read the landing table, which stores each line with its line number in the source file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import sum_if
from tapmart.functions.csv_text import infer_value_type
from tapmart.functions.times import date_of
from tapmart.operators.csv_records import parse_lines, with_fields
from tapmart.operators.dedup import filter_not_null
from tapmart.plans.silver import stage_records, with_integer_fare
from tapmart.schemas import INT, TEXT, TRIPS_SCHEMA, struct_of
from tapmart.sources.catalog import create_literal_df, read_source
from tapmart.sources.storage import Target, Warehouse


def filter_data_lines(landing_df: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return landing_df.where((F.col("line_no") != 1) & (F.col("line") != ""))


def infer_types(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer each CSV column's narrowest type and count its values by type, skipping lines with a wrong field count."""
    complete_df = with_fields(lines_df).where(F.size("fields") == len(column_names))
    values_df = complete_df.select(F.posexplode("fields").alias("place", "text"))
    type_counts_df = values_df.groupBy(
        "place", infer_value_type("text").alias("kind")
    ).count()
    columns_df = create_literal_df(
        lines_df.sparkSession,
        list(enumerate(column_names)),
        struct_of(place=INT, column_name=TEXT),
    )

    counts = {
        value_type: sum_if(F.col("kind") == value_type, "count")
        for value_type in ("empty", "int", "bigint", "decimal", "time", "text")
    }
    numeric_count = counts["int"] + counts["bigint"] + counts["decimal"]
    numeric_type = (
        F.when(counts["decimal"] > 0, "double")
        .when(counts["bigint"] > 0, "bigint")
        .otherwise("int")
    )
    inferred_type = (
        F.when(
            (numeric_count > 0) & (counts["time"] + counts["text"] == 0), numeric_type
        )
        .when((counts["time"] > 0) & (numeric_count + counts["text"] == 0), "timestamp")
        .otherwise("string")
    )
    return (
        columns_df.join(type_counts_df, "place", "left")
        .groupBy("column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            counts["empty"].alias("n_empty"),
            (counts["int"] + counts["bigint"]).alias("n_integer"),
            *[
                counts[value_type].alias(f"n_{value_type}")
                for value_type in ("decimal", "time", "text")
            ],
        )
    )


def parse_records_leniently(lines_df: DataFrame) -> DataFrame:
    """Parse complete lines with a valid card id into staged records. Invalid values become null and are counted."""
    records = stage_records(
        parse_lines(lines_df, TRIPS_SCHEMA).where(
            F.col("n_fields") == len(TRIPS_SCHEMA)
        )
    )
    return with_integer_fare(filter_not_null(records, "card_id")).withColumn(
        "date_key", date_of("tap_in_timestamp")
    )


def csv_reject_report(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report the location and reason for each line rejected from bronze, and quarantine it with its raw text."""
    parsed_df = parse_lines(
        filter_data_lines(read_source(spark, data_dir, "landing_lines")), TRIPS_SCHEMA
    )
    columns = (
        "line_id",
        "file_name",
        "line_no",
        "n_fields",
        "reason",
        "bad_column",
        "line",
    )
    rejected_df = filter_not_null(parsed_df, "reason").select(*columns)
    return (
        Warehouse.at(spark, target).publish("rejected_lines", rejected_df).drop("line")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from the landed files and count the values matching each type."""
    return infer_types(
        filter_data_lines(read_source(spark, data_dir, "landing_lines")),
        TRIPS_SCHEMA.names,
    )


def silver_cast_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast landed records leniently, keeping records with invalid values and counting those in ``bad_fields``."""
    return parse_records_leniently(
        filter_data_lines(read_source(spark, data_dir, "landing_lines"))
    ).select(
        "line_id",
        "transaction_id",
        "card_id",
        "customer_birthdate",
        "payment_amount",
        "tap_in_latitude",
        "tap_in_longitude",
        "tap_out_latitude",
        "tap_out_longitude",
        "tap_in_timestamp",
        "tap_out_timestamp",
        "date_key",
        "bad_fields",
    )
