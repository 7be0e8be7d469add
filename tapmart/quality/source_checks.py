"""Data quality checks on the source tables, before silver's filters and defaults mask bad data.

Each job writes its failures to its own table, overwriting those of the previous run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import sql_name, sql_string_literal
from tapmart.operators.dedup import filter_not_null
from tapmart.quality.checks import (
    Check,
    Severity,
    accepted_values,
    relationships,
    row_test,
    unique,
)
from tapmart.quality.runner import (
    CHECK_KEY,
    Result,
    compute_coverage,
    find_row_test_failures,
    run_checks,
    summary,
)
from tapmart.schemas import GENDERS
from tapmart.sources.catalog import read_source
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Target, Warehouse


@row_test("comes_before")
def comes_before(column: str, later: str) -> Column:
    """Check that ``column`` is strictly less than ``later`` when both are non-null."""
    return F.col(column) < F.col(later)


def _make_order_check(
    label: str,
    table: str,
    column: str,
    later: str,
    severity: Severity,
    where: str = "true",
) -> Check:
    return Check(
        table, "comes_before", column, severity, where, {"later": later}, label=label
    )


NOT_NULL_CHECKS = (
    *[
        Check("trips_raw", "not_null", column)
        for column in (
            "transID",
            "payCardID",
            "payAmount",
            "tapInStops",
            "tapOutStops",
            "tapInTime",
        )
    ],
    Check("trips_raw", "not_null", "payCardBank", "warn"),
)
ORDER_CHECKS = (
    _make_order_check(
        "trip_times",
        "trips_raw",
        "tapInTime",
        "tapOutTime",
        "error",
        where="payCardID IS NOT NULL",
    ),
    _make_order_check(
        "stop_order",
        "trips_raw",
        "stopStartSeq",
        "stopEndSeq",
        "warn",
        where="direction IN (0, 1)",
    ),
    _make_order_check(
        "received_after_tap", "trip_feed", "tapInTime", "received_at", "warn"
    ),
)


def summarize_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the record count, distinct version count and differing columns for each duplicate key."""
    duplicates = df.join(materialize(unique(df, key).select(key)), key, "left_semi")
    # Grouping by a struct shuffles on the whole row, which spreads a key's versions across partitions.
    versions = (
        duplicates.selectExpr("struct(*) AS row")
        .groupBy("row")
        .agg(F.count("*").alias("_copies"))
    )
    differing_columns_sql = ", ".join(
        _name_if_varying_sql(column) for column in df.columns
    )
    return (
        versions.select("row.*", "_copies")
        .groupBy(key)
        .agg(
            F.sum("_copies").alias("n_records"),
            F.count("*").alias("n_versions"),
            F.expr(f"concat_ws(',', {differing_columns_sql})").alias(
                "differing_columns"
            ),
        )
    )


def _name_if_varying_sql(column: str) -> str:
    name = sql_name(column)
    return f"if(min({name}) <> max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1, {sql_string_literal(column)}, NULL)"


def check_unique_transactions(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report duplicate transaction ids, distinguishing exact duplicates from conflicting versions."""
    failures = summarize_duplicates(
        read_source(spark, data_dir, "trips_raw"), "transID"
    )
    return _store_failures(
        Check("trips_raw", "unique", "transID", label="unique_transactions"),
        failures,
        target,
    )


def check_not_null_bronze(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report each bronze row once per required column that is null."""
    failures = find_row_test_failures(
        read_source(spark, data_dir, "trips_raw"), NOT_NULL_CHECKS
    )
    failures = failures.select(
        "_check.column_name", "_check.severity", "transID", "payCardID", "tapInTime"
    )
    warehouse = Warehouse.at(spark, target)
    published_df = warehouse.publish("required_values_failures", failures)
    null_counts = dict(published_df.groupBy("column_name").count().collect())
    for check in NOT_NULL_CHECKS:
        Result(check, null_counts.get(check.column, 0)).announce(warehouse)
    return published_df


def check_accepted_gender(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Warn about bronze gender values other than 'M' and 'F', and return their record and card counts."""
    card_count = F.count_distinct("payCardID").alias("n_cards")
    failures = accepted_values(
        read_source(spark, data_dir, "trips_raw"), "payCardSex", GENDERS, [card_count]
    )
    check = Check(
        "trips_raw", "accepted_values", "payCardSex", "warn", label="accepted_gender"
    )
    return _store_failures(
        check, failures.withColumnRenamed("payCardSex", "bad_value"), target
    )


def check_stop_relationships(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report bronze tap-ins and tap-outs whose stop is missing from the stop register."""
    bronze = read_source(spark, data_dir, "trips_raw")
    taps = bronze.unpivot(
        "transID", ["tapInStops", "tapOutStops"], "column_name", "stop_id"
    )
    failures = relationships(
        taps, "stop_id", read_source(spark, data_dir, "stop_register"), "stop_id"
    )
    check = Check(
        "trips_raw", "relationships_not_null_safe", "stop_id", label="listed_stops"
    )
    return _store_failures(
        check, failures.select("column_name", "stop_id", "transID"), target
    )


def check_card_relationships(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report cards that have trips but are missing from the card register.

    Trips are aggregated by card before the join, so heavily used cards do not skew it.
    """
    cards = (
        filter_not_null(read_source(spark, data_dir, "trips_raw"), "payCardID")
        .groupBy("payCardID")
        .agg(
            F.count("*").alias("n_records"),
            F.min("tapInTime").alias("first_seen"),
            F.max("tapInTime").alias("last_seen"),
        )
    )
    failures = relationships(
        cards, "payCardID", read_source(spark, data_dir, "card_register"), "payCardID"
    )
    return _store_failures(
        Check("trips_raw", "relationships", "payCardID", label="registered_cards"),
        failures,
        target,
    )


def check_custom_order_rule(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Validate timestamp and stop order by running a custom row test through the standard runner."""
    tables = {
        check.table: read_source(spark, data_dir, check.table) for check in ORDER_CHECKS
    }
    results = run_checks(
        ORDER_CHECKS, tables, Warehouse.at(spark, target), "order_rule_failures"
    )
    report = summary(spark, results).join(
        compute_coverage(ORDER_CHECKS, tables), list(CHECK_KEY)
    )
    return report.select("check_name", "severity", "rows_checked", "failures", "status")


def _store_failures(check: Check, failures: DataFrame, target: Target) -> DataFrame:
    warehouse = Warehouse.at(failures.sparkSession, target)
    published_df = warehouse.publish(f"{check.label}_failures", failures)
    Result(check, published_df.count()).announce(warehouse)
    return published_df
