"""End-to-end pipeline runs: build and validate silver, then build and validate the star schema.

Every run is a full rebuild from bronze that overwrites each table, so a scheduler can run it daily,
skip backfills for missed days, and safely retry after a failure. Use a separate warehouse location
for each star schema, because they share some table names.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.analytics.dashboards import build_dashboard_data
from tapmart.operators.reshape import union_all
from tapmart.plans.bronze import ingest_csv
from tapmart.plans.gold import CARD_STAR, TRIP_STAR, Model, publish_models
from tapmart.plans.silver import (
    FILL_AUDIT_COLUMN,
    SILVER_COLUMNS,
    Grain,
    build_silver,
    publish_silver,
)
from tapmart.quality.checks import Check
from tapmart.quality.runner import Result, has_error, run_checks
from tapmart.quality.suites import (
    CARD_STAR_CHECKS,
    GOLD_FAILURES,
    SILVER_CHECKS,
    SILVER_FAILURES,
    TRIP_STAR_CHECKS,
)
from tapmart.schemas import BOOLEAN, INT, LONG, TEXT, struct_of
from tapmart.session import run_concurrently
from tapmart.sources.catalog import create_literal_df, read_source
from tapmart.sources.storage import Target, Warehouse

log = logging.getLogger(__name__)

_STARS: Mapping[Grain, tuple[Mapping[str, Model], Sequence[Check]]] = {
    "card": (CARD_STAR, CARD_STAR_CHECKS),
    "transaction": (TRIP_STAR, TRIP_STAR_CHECKS),
}
_MODEL_STATE_SCHEMA = struct_of(
    model_name=TEXT,
    state=TEXT,
    row_count=LONG,
    checks_run=INT,
    checks_warned=INT,
    checks_failed=INT,
)
_MART_STATE_SCHEMA = struct_of(
    table_name=TEXT, rebuilt=BOOLEAN, row_count=LONG, blocking_failures=LONG
)


@dataclass(frozen=True)
class RunResult:
    """The tables written by a pipeline run and the results of its quality checks."""

    warehouse: Warehouse
    marts: Sequence[str]
    written: Mapping[str, DataFrame]
    results: Sequence[Result]

    @property
    def failed(self) -> bool:
        """Whether any silver or gold check with severity 'error' failed."""
        return has_error(self.results)

    def report(self) -> DataFrame:
        """Return one row per model with its build state, row count and check summary."""
        row_counts, rows = _count_rows(self.written), []
        for name in ("silver", *self.marts):
            statuses = [
                result.status for result in self.results if result.check.table == name
            ]
            if name in row_counts:
                rows.append(
                    (
                        name,
                        "built",
                        row_counts[name],
                        len(statuses),
                        *map(statuses.count, ("warn", "error")),
                    )
                )
            else:
                rows.append((name, "skipped", None, None, None, None))
        return create_literal_df(self.warehouse.spark, rows, _MODEL_STATE_SCHEMA)

    def mart_status(self) -> DataFrame:
        """Return one row per mart: whether this run rebuilt it, its current row count and the blocking failure count."""
        tables = {name: self.warehouse.table(name) for name in self.marts}
        row_counts = _count_rows(
            {name: table.read() for name, table in tables.items() if table.exists()}
        )
        errors = [result for result in self.results if result.status == "error"]
        blocking_failures = sum(
            result.failures for result in errors if result.check.table == "silver"
        )
        rows = [
            (name, name in self.written, row_counts.get(name), blocking_failures)
            for name in self.marts
        ]
        return create_literal_df(self.warehouse.spark, rows, _MART_STATE_SCHEMA)


def rebuild(
    bronze: DataFrame, warehouse: Warehouse, grain: Grain = "card"
) -> RunResult:
    """Rebuild silver, then the star schema for ``grain`` unless an error-severity silver check fails.

    Silver is written once, so all marts read the same rows. A blocked run leaves the previous marts in
    place; gold check failures are reported without a rollback. The trip star also publishes ``dashboards``.
    """
    models, gold_checks = _STARS[grain]
    has_all_trips = grain == "transaction"
    silver = build_silver(
        bronze,
        grain,
        (*SILVER_COLUMNS, FILL_AUDIT_COLUMN) if has_all_trips else SILVER_COLUMNS,
    )
    written = {"silver": publish_silver("silver", silver, grain, warehouse)}
    results = run_checks(SILVER_CHECKS, written, warehouse, SILVER_FAILURES)
    if not has_error(results):
        written |= publish_models(models, written["silver"], warehouse)
        run_gold_checks = partial(
            run_checks, gold_checks, written, warehouse, GOLD_FAILURES
        )
        gold_results, dashboards = run_concurrently(
            warehouse.spark,
            [run_gold_checks, partial(_publish_dashboards, written, warehouse)],
        )
        results = results + gold_results
        written = written | dashboards
    run_result = RunResult(
        warehouse,
        [*models, "dashboards"] if has_all_trips else list(models),
        written,
        results,
    )
    if run_result.failed:
        log.error(
            "the run in %s failed its checks after writing %s",
            warehouse.location,
            ", ".join(written),
        )
    return run_result


def refresh_dashboards(
    landing: str, warehouse: Warehouse, file_name: Column | None = None
) -> RunResult:
    """Ingest the CSV files under ``landing`` into bronze, then rebuild the trip star and the ``dashboards`` table."""
    return rebuild(ingest_csv(landing, warehouse, file_name), warehouse, "transaction")


def warehouse_build(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Build and validate silver and the card star in one run, and return a per-model report."""
    return rebuild(
        read_source(spark, data_dir, "trips_raw"), Warehouse.at(spark, target)
    ).report()


def _publish_dashboards(
    star: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish the ``dashboards`` table if the star schema includes ``fct_trip``."""
    if "fct_trip" not in star:
        return {}
    dashboard_data = build_dashboard_data(star["fct_trip"], star["dim_date"])
    return {
        "dashboards": warehouse.publish(
            "dashboards", dashboard_data, description="The four dashboards' figures."
        )
    }


def _count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    if not tables:
        return {}
    tagged_rows = union_all(
        df.select(F.lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        tagged_rows.groupBy("name").count().collect()
    )
