"""Bronze layer: parse landed CSV lines into typed, uncleaned records and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.operators.csv_records import parse_lines
from tapmart.schemas import INT, TEXT, TRIPS_SCHEMA, struct_of
from tapmart.sources.catalog import register_view
from tapmart.sources.landing import drop_headers, read_landing
from tapmart.sources.storage import View, Warehouse

_LOADED = "outcome = 'loaded'"
_REJECTED = "outcome = 'rejected'"
_QUARANTINE_COLUMNS = ("file_name", "line", "n_fields", "reason", "bad_column")
_STORAGE_SCHEMA = struct_of(
    file_name=TEXT,
    line=TEXT,
    n_fields=INT,
    reason=TEXT,
    bad_column=TEXT,
    **{field.name: field.dataType for field in TRIPS_SCHEMA},
    outcome=TEXT,
)


class Bronze:
    """The bronze table and its quarantine.

    Both are partitions of a single table, so the files are read and parsed only once and a failed
    load cannot update one without the other.
    """

    def __init__(self, warehouse: Warehouse, name: str = "bronze") -> None:
        self.name = name
        views = [
            View(
                name,
                "The fare system's records as they landed.",
                TRIPS_SCHEMA.names,
                _LOADED,
            ),
            View(
                f"{name}_quarantine",
                "The landed lines that could not be read.",
                _QUARANTINE_COLUMNS,
                _REJECTED,
            ),
        ]
        self.table = warehouse.table(
            name, schema=_STORAGE_SCHEMA, partition_by=["outcome"], views=views
        )

    def replace(self, lines: DataFrame) -> DataFrame:
        """Overwrite the table with ``lines``, register the bronze and quarantine views, and return the records."""
        self.table.replace(_parse_and_classify_lines(lines))
        register_view(self.quarantine(), f"{self.name}_quarantine")
        return register_view(self.records().drop("file_name"), self.name)

    def append(self, lines: DataFrame, batch_id: str = "") -> None:
        """Parse ``lines`` and append them to the table."""
        self.table.append(_parse_and_classify_lines(lines), batch_id)

    def records(self) -> DataFrame:
        """Return the loaded records with their source ``file_name``."""
        return self.table.read().where(_LOADED).select("file_name", *TRIPS_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return self.table.read().where(_REJECTED).select(*_QUARANTINE_COLUMNS)

    def ledger(self) -> DataFrame:
        """Return each file's loaded and rejected row counts and the tap-in time range of its loaded rows."""
        tap_in = F.when(F.expr(_LOADED), F.col("tapInTime"))
        return (
            self.table.read()
            .groupBy("file_name")
            .agg(
                F.count_if(F.expr(_LOADED)).alias("loaded_rows"),
                F.count_if(F.expr(_REJECTED)).alias("rejected_rows"),
                F.min(tap_in).alias("first_tap_in"),
                F.max(tap_in).alias("last_tap_in"),
            )
        )


def ingest_csv(
    landing: str, warehouse: Warehouse, file_name: Column | None = None
) -> DataFrame:
    """Overwrite bronze with the CSV files in the ``landing`` directory and return the stored records."""
    return Bronze(warehouse).replace(
        drop_headers(read_landing(warehouse.spark, landing, file_name))
    )


def _parse_and_classify_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines into the storage schema, keeping the raw text only for rejected lines."""
    is_rejected = F.col("reason").isNotNull()
    outcome_cols = {
        "outcome": F.when(is_rejected, "rejected").otherwise("loaded"),
        "line": F.when(is_rejected, F.col("line")),
    }
    return (
        parse_lines(lines.where(F.col("line") != ""), TRIPS_SCHEMA)
        .withColumns(outcome_cols)
        .select(*_STORAGE_SCHEMA.names)
    )
