"""Data quality check suites for silver and the two star schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapmart.plans.gold import CARD_STAR, STAR_COLUMNS, TRIP_STAR, publish_models
from tapmart.plans.silver import load_silver
from tapmart.quality.checks import Check
from tapmart.quality.runner import run_checks, summary
from tapmart.schemas import GENDERS
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse

SILVER_FAILURES = "silver_check_failures"
GOLD_FAILURES = "gold_check_failures"


def primary_key_checks(table: str, column: str) -> list[Check]:
    """Return uniqueness and not-null checks for a primary key column."""
    return [Check(table, "unique", column), Check(table, "not_null", column)]


def foreign_key_checks(
    table: str, column: str, parent: str, key: str, test: str = "relationships"
) -> list[Check]:
    """Return not-null and referential integrity checks for a foreign key to ``parent``."""
    return [
        Check(table, "not_null", column),
        Check(table, test, column, parent=parent, arguments={"key": key}),
    ]


def _gender_check(table: str) -> Check:
    condition = "customer_gender IS NOT NULL"
    return Check(
        table,
        "accepted_values",
        "customer_gender",
        "warn",
        where=condition,
        arguments={"values": GENDERS},
    )


def _fact_checks(fact_table: str, station_table: str, station_test: str) -> list[Check]:
    return [
        *primary_key_checks(fact_table, "transaction_id"),
        *foreign_key_checks(
            fact_table, "tap_in_id", station_table, "station_id", station_test
        ),
        *foreign_key_checks(
            fact_table, "tap_out_id", station_table, "station_id", station_test
        ),
        *foreign_key_checks(fact_table, "date_key", "dim_date", "date_key"),
        Check(fact_table, "not_null", "payment_amount"),
        _gender_check(fact_table),
    ]


SILVER_CHECKS = (
    *primary_key_checks("silver", "transaction_id"),
    Check("silver", "not_null", "card_id"),
    Check("silver", "not_null", "payment_amount"),
    Check("silver", "not_null", "card_bank_name", "warn"),
    _gender_check("silver"),
)
CARD_STAR_CHECKS = (
    *primary_key_checks("dim_cards", "card_id"),
    *primary_key_checks("dim_station", "station_id"),
    *primary_key_checks("dim_date", "date_key"),
    *_fact_checks("fct_transaction", "dim_station", "relationships_not_null_safe"),
)
TRIP_STAR_CHECKS = (
    *primary_key_checks("dim_cards", "card_id"),
    *primary_key_checks("dim_station_geographic", "station_id"),
    *primary_key_checks("dim_corridor", "corridor_id"),
    *primary_key_checks("dim_date", "date_key"),
    *_fact_checks("fct_trip", "dim_station_geographic", "relationships"),
    *foreign_key_checks("fct_trip", "corridor_id", "dim_corridor", "corridor_id"),
    *foreign_key_checks("fct_trip", "card_id", "dim_cards", "card_id"),
)


def silver_check_suite(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Validate silver at card grain and store the failures."""
    columns = list(dict.fromkeys(check.column for check in SILVER_CHECKS))
    tables = {"silver": materialize(load_silver(spark, data_dir, "card", columns))}
    return summary(
        spark,
        run_checks(SILVER_CHECKS, tables, Warehouse.at(spark, target), SILVER_FAILURES),
    )


def gold_check_suite(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Build the card star schema regardless of silver quality, validate its keys and values, and store the failures."""
    warehouse = Warehouse.at(spark, target)
    tables = publish_models(
        CARD_STAR,
        materialize(load_silver(spark, data_dir, "card", STAR_COLUMNS)),
        warehouse,
    )
    return summary(
        spark, run_checks(CARD_STAR_CHECKS, tables, warehouse, GOLD_FAILURES)
    )


def trip_star_check_suite(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Build the trip star schema, validate its keys (including the corridor key) and values, and store the failures."""
    warehouse = Warehouse.at(spark, target)
    silver = materialize(load_silver(spark, data_dir, "transaction", STAR_COLUMNS))
    tables = publish_models(TRIP_STAR, silver, warehouse)
    return summary(
        spark, run_checks(TRIP_STAR_CHECKS, tables, warehouse, GOLD_FAILURES)
    )
