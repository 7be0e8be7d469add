"""Report the records and values that fail the daily checks, using each check's failure table in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.operators.reshape import union_all
from tapmart.plans.gold import CARD_STAR
from tapmart.plans.silver import build_silver
from tapmart.quality.checks import Check
from tapmart.quality.runner import CHECK_KEY, run_checks
from tapmart.quality.suites import CARD_STAR_CHECKS, SILVER_CHECKS
from tapmart.schemas import DATE, INT, LONG, TEXT, TIME
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Warehouse

# Columns reported for each failing row, if present in its table.
_REPORTED_COLUMNS = {
    "card_id": LONG,
    "transaction_id": TEXT,
    "payment_amount": INT,
    "tap_in_timestamp": TIME,
    "date_key": DATE,
}


def check_all_models(bronze_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build silver and the card star from ``bronze_df``, run all their checks and return the failures.

    Only failures are written to the warehouse; its marts are unchanged. Errors are recorded in its ``failed_checks``.
    """
    warehouse = warehouse.named()
    checks = (*SILVER_CHECKS, *CARD_STAR_CHECKS)
    silver_df = materialize(build_silver(bronze_df, "card"))
    models = {"silver": silver_df} | {
        name: build_model(silver_df) for name, build_model in CARD_STAR.items()
    }
    run_checks(checks, models, warehouse, "check_failures")
    return load_failures(warehouse.spark, warehouse.database, checks)


def load_failures(
    spark: SparkSession, database: str, checks: Sequence[Check]
) -> DataFrame:
    """Load the latest run's failures. Each row is a ``bad_value`` with its ``n_records``, or one failing record."""

    def read_check_failures(check: Check) -> DataFrame:
        failures_df = spark.table(f"{database}.{check.failure_table}")
        is_aggregated = "n_records" in failures_df.columns
        record_columns = (
            {} if is_aggregated else {name: F.col(name) for name in failures_df.columns}
        )
        return failures_df.select(
            *[
                F.lit(value).alias(name)
                for name, value in zip(CHECK_KEY, check.identity, strict=True)
            ],
            F.lit(check.severity).alias("severity"),
            F.col(check.column).cast(TEXT).alias("bad_value"),
            (F.col("n_records") if is_aggregated else F.lit(1))
            .cast(LONG)
            .alias("n_records"),
            *[
                F.lit(record_columns.get(name)).cast(data_type).alias(name)
                for name, data_type in _REPORTED_COLUMNS.items()
            ],
        )

    return union_all(map(read_check_failures, checks))
