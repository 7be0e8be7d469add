"""Data quality check runner. A single job finds and writes all failures; only counts are collected to the driver."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import any_of, sql_string_literal
from tapmart.operators.reshape import unpivot_roles, union_all
from tapmart.quality.checks import ROW_TESTS, TABLE_TESTS, Check
from tapmart.schemas import LONG, TEXT, struct_of
from tapmart.session import run_concurrently
from tapmart.sources.catalog import create_literal_df, create_empty_df
from tapmart.sources.storage import Warehouse

log = logging.getLogger(__name__)

CHECK_KEY = ("table_name", "check_name", "column_name")
_SUMMARY_SCHEMA = struct_of(
    **dict.fromkeys(CHECK_KEY, TEXT), severity=TEXT, failures=LONG, status=TEXT
)


@dataclass(frozen=True)
class Result:
    """A check and its failure count."""

    check: Check
    failures: int

    @property
    def status(self) -> str:
        """The check's severity if it failed, otherwise 'pass'."""
        return self.check.severity if self.failures else "pass"

    def announce(self, warehouse: Warehouse) -> None:
        """Log any failures at the check's severity level and record errors in ``warehouse.failed_checks``."""
        if self.status == "error":
            warehouse.failed_checks.append(self.check.identity)
        if self.failures:
            level = logging.ERROR if self.status == "error" else logging.WARNING
            log.log(
                level,
                "%s: %s on %s has %d failures",
                *self.check.identity,
                self.failures,
            )


def run_checks(
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    overview: str,
) -> list[Result]:
    """Run all checks and overwrite the failures stored by the previous run.

    The ``overview`` table holds every failure as JSON in its ``failure`` column. Each check also has its own
    ``failure_table`` with typed columns, which is empty if it passes. Failures are logged and returned,
    never raised. The input tables are scanned several times, so materialize them first.
    """
    if not checks or len({check.failure_table for check in checks}) < len(checks):
        raise ValueError(
            "give at least one check, and a label to checks that share table, test and column"
        )
    failure_dfs = [
        _find_failures(check, tables) for check in checks if check.test in TABLE_TESTS
    ]
    for table, row_checks in _group_by_table(
        [check for check in checks if check.test in ROW_TESTS]
    ).items():
        failure_dfs.append(find_row_test_failures(tables[table], row_checks))
    overview_df = warehouse.table(overview).replace(
        union_all(map(_failures_to_json, failure_dfs))
    )

    counts = {
        tuple(check_key): count
        for *check_key, count in overview_df.groupBy(*CHECK_KEY).count().collect()
    }
    results = [Result(check, counts.get(check.identity, 0)) for check in checks]
    run_concurrently(
        warehouse.spark,
        [
            partial(_store_typed_failures, result, tables, warehouse)
            for result in results
        ],
    )
    for result in results:
        result.announce(warehouse)
    return results


def has_error(results: Sequence[Result]) -> bool:
    """Return whether any check with severity 'error' failed."""
    return any(result.status == "error" for result in results)


def summary(spark: SparkSession, results: Sequence[Result]) -> DataFrame:
    """Return one row per check with its severity, failure count and status."""
    rows = [
        (*result.check.identity, result.check.severity, result.failures, result.status)
        for result in results
    ]
    return create_literal_df(spark, rows, _SUMMARY_SCHEMA)


def compute_coverage(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``rows_checked`` for each check: the number of in-scope rows whose checked value is not null."""
    coverage_dfs = []
    for table, table_checks in _group_by_table(checks).items():
        counts = [
            F.struct(
                _check_struct(check),
                F.count(_checked_value(check)).alias("rows_checked"),
            )
            for check in table_checks
        ]
        coverage_dfs.append(
            tables[table]
            .agg(F.array(*counts).alias("counts"))
            .select(F.inline("counts"))
        )
    return union_all(coverage_dfs).select("_check.*", "rows_checked").drop("severity")


def find_row_test_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed row test, using a single scan. The ``_check`` struct identifies the check."""
    check_exprs = [
        {"_check": _check_struct(check), "_failed": ~_checked_value(check)}
        for check in checks
    ]
    failed_df = df.where(any_of(exprs["_failed"] for exprs in check_exprs))
    return (
        unpivot_roles(failed_df, check_exprs, keep=["*"])
        .where("_failed")
        .drop("_failed")
    )


def _store_typed_failures(
    result: Result, tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Write a check's failures to its typed failure table.

    A passing check skips the second scan. It writes an empty table only if the warehouse has a catalog
    database or the table exists from an earlier run.
    """
    table = warehouse.table(result.check.failure_table)
    if result.failures or warehouse.database or table.exists():
        failures = _find_failures(result.check, tables).drop("_check")
        table.replace(
            failures
            if result.failures
            else create_empty_df(warehouse.spark, failures.schema)
        )


def _find_failures(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    if check.test in ROW_TESTS:
        return find_row_test_failures(tables[check.table], [check])
    parent_kwargs = {} if check.parent is None else {"parent": tables[check.parent]}
    filtered_df = tables[check.table].where(check.where)
    failures = TABLE_TESTS[check.test](
        filtered_df, check.column, **parent_kwargs, **check.arguments
    )
    return failures.withColumn("_check", _check_struct(check))


def _checked_value(check: Check) -> Column:
    """Return a row test's result or a table test's input column, or null for rows excluded by ``check.where``."""
    test = ROW_TESTS.get(check.test)
    return F.when(
        F.expr(check.where),
        test(check.column, **check.arguments) if test else F.col(check.column),
    )


def _check_struct(check: Check) -> Column:
    values = dict(zip(CHECK_KEY, check.identity, strict=True), severity=check.severity)
    fields = ", ".join(
        f"{sql_string_literal(value)} AS {name}" for name, value in values.items()
    )
    return F.expr(f"struct({fields}) AS _check")


def _failures_to_json(failures: DataFrame) -> DataFrame:
    json_expr = "to_json(struct(* EXCEPT (_check)), map('ignoreNullFields', 'false'))"
    return failures.selectExpr("_check.*", f"{json_expr} AS failure")


def _group_by_table(checks: Sequence[Check]) -> dict[str, list[Check]]:
    checks_by_table: dict[str, list[Check]] = {}
    for check in checks:
        checks_by_table.setdefault(check.table, []).append(check)
    return checks_by_table
