"""Run streaming queries that update stored tables with exactly-once semantics across restarts.

Feed records can arrive arbitrarily late, so these streams set no watermark and drop no late data. State
is stored on disk in RocksDB, and each micro-batch writes only changed rows. Retries are idempotent
because they reuse the same batch ID; see ``storage.Table``. A running stream lists each table's
directory once, and each batch cleans up its own intermediate results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapmart.plans.silver import stage_records
from tapmart.sources.catalog import source_path
from tapmart.sources.feed import stream_feed
from tapmart.sources.scratch import passing_steps
from tapmart.sources.storage import Listings, Table, sole_writer

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class LiveTable:
    """A target ``table``, its stream of ``changes``, and a ``write`` callback taking each micro-batch and its ID."""

    table: Table
    changes: DataFrame
    write: Callable[[DataFrame, str], None]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the last checkpoint. Trigger every ``interval`` if given, else process available data and stop."""
        listings: Listings = {}

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with sole_writer(listings), passing_steps(batch_df.sparkSession):
                self.write(batch_df, f"stream-{batch_id}")

        writer = (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(write_batch)
        )
        with _default_settings(self.changes.sparkSession, _STATE_STORE_SETTINGS):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run and return a snapshot of the table."""
        self.start().awaitTermination()
        return self.table.read()


def load_live_records(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed in ``data_dir`` as a stream with staging column names."""
    return stage_records(
        stream_feed(spark, source_path(data_dir, "trip_feed"), files_per_batch)
    )


@contextmanager
def adaptive_plans(batch: DataFrame, spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the adaptive query execution (AQE) setting of ``spark`` to the session of ``batch``.

    A stateful stream runs in a cloned session with AQE disabled, where Spark ignores rebalance hints.
    Stateful operators are planned before the batch reaches ``foreachBatch``, so they are not affected.
    """
    conf = batch.sparkSession.conf
    previous_value = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        conf.set(_AQE_ENABLED_KEY, previous_value)


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set in the session; a stream copies them on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
