"""Generic data quality tests and the check definitions that apply them.

A *row test* evaluates each row independently, like a SQL check constraint: true passes, false fails, and
null means not applicable. All row tests on a table share one scan. A *table test* takes the whole table
and returns the failures. Register additional tests with ``row_test`` and ``table_test``.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.operators.dedup import distinct_join_keys, filter_not_null

Severity = Literal["error", "warn"]

ROW_TESTS: dict[str, Callable[..., Column]] = {}
TABLE_TESTS: dict[str, Callable[..., DataFrame]] = {}


@dataclass(frozen=True)
class Check:
    """A registered ``test`` applied to a table column.

    ``where`` is a SQL predicate that filters the rows to check. ``arguments`` and the table named by
    ``parent`` are passed to the test. ``label`` distinguishes multiple uses of a test on the same column.
    """

    table: str
    test: str
    column: str
    severity: Severity = "error"
    where: str = "true"
    arguments: Mapping[str, Any] = field(default_factory=dict)
    parent: str | None = None
    label: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in get_args(Severity):
            raise ValueError(
                f"severity must be 'error' or 'warn', not {self.severity!r}"
            )
        if self.test not in ROW_TESTS | TABLE_TESTS:
            raise ValueError(f"no test is registered as {self.test!r}")

    @property
    def identity(self) -> tuple[str, str, str]:
        """The table, check name and column that identify this check in reports."""
        return self.table, self.label or self.test, self.column

    @property
    def failure_table(self) -> str:
        """The name of the table that stores this check's failures."""
        return re.sub(
            r"\W", "_", "_".join(["failed", *self.identity]).lower(), flags=re.ASCII
        )


def parse_checks(toml_text: str) -> tuple[dict[str, str], list[Check]]:
    """Parse table locations and checks from TOML with a ``[tables]`` section and one ``[[check]]`` per check."""
    config = tomllib.loads(toml_text)
    checks = [Check(**check_config) for check_config in config.get("check", [])]
    referenced_tables = {
        name
        for check in checks
        for name in (check.table, check.parent)
        if name is not None
    }
    return {
        name: config.get("tables", {}).get(name, name)
        for name in sorted(referenced_tables)
    }, checks


def row_test(name: str) -> Callable:
    """Register a function ``(column, **arguments) -> condition`` as the test ``name``."""
    return _make_register_decorator(ROW_TESTS, name)


def table_test(name: str) -> Callable:
    """Register a function ``(rows, column, **arguments) -> failures`` as the test ``name``."""
    return _make_register_decorator(TABLE_TESTS, name)


def _make_register_decorator(registry: dict[str, Callable], name: str) -> Callable:
    def register(test_fn: Callable) -> Callable:
        if name in ROW_TESTS | TABLE_TESTS:
            raise ValueError(f"a test is already registered as {name!r}")
        registry[name] = test_fn
        return test_fn

    return register


@row_test("not_null")
def not_null(column: str) -> Column:
    """Check that ``column`` is not null."""
    return F.col(column).isNotNull()


@table_test("unique")
def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with their counts in ``n_records``."""
    return (
        filter_not_null(rows, column)
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


@table_test("accepted_values")
def accepted_values(
    rows: DataFrame, column: str, values: Sequence, details: Sequence[Column] = ()
) -> DataFrame:
    """Return non-null values not in ``values``, with ``n_records`` and any aggregates in ``details``."""
    invalid_df = filter_not_null(rows, column).where(~F.col(column).isin(*values))
    return invalid_df.groupBy(column).agg(F.count("*").alias("n_records"), *details)


@table_test("relationships")
@table_test("relationships_not_null_safe")
def relationships(
    rows: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return rows whose foreign key has no matching ``key`` in ``parent``. Nulls on either side are ignored.

    Uses an anti join because ``NOT IN`` would force a broadcast of the parent regardless of its size.
    """
    parent_keys_df = distinct_join_keys(parent, key).toDF("_parent_key")
    return filter_not_null(rows, column).join(
        parent_keys_df, F.col(column) == F.col("_parent_key"), "left_anti"
    )
