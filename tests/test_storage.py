"""Tests for table atomicity and idempotency, catalog integration, and the checkpoint directory."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapmart.session import run_concurrently
from tapmart.sources.catalog import write_table
from tapmart.sources.scratch import materialize
from tapmart.sources.storage import Table, Warehouse, open_table
from tests.support import (
    make_df,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
    settings,
)


def pairs(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr(
                "if(id = 3, raise_error('lost'), 'b') AS key", "int(id) AS value"
            )
        )
    assert collect_rows(warehouse.table("numbers").read()) == [("a", 1)]
    assert collect_rows(table.replace(pairs(spark, ("c", 3)))) == [("c", 3)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table("numbers")
    before_df = table.replace(pairs(spark, ("a", 1)))
    after_df = table.replace(before_df.withColumn("value", F.col("value") + 1))
    assert (collect_rows(before_df), collect_rows(after_df)) == ([("a", 1)], [("a", 2)])
    assert len(table.superseded()) == 1


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id in ("first", "second", "second"):
        table.append(pairs(spark, (batch_id, 1)), batch_id)
    assert collect_rows(table.read()) == [("first", 1), ("second", 1)]


@pytest.mark.parametrize("interval", [2, 16])
def test_upsert_inserts_updates_and_deletes_with_or_without_compaction(
    spark, tmp_path, interval
):
    table = Table(spark, str(tmp_path), keys=["key"], changes_per_fold=interval)
    table.replace(pairs(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(pairs(spark, ("b", 2), ("c", 2), (None, 2)), "one")
    table.upsert(
        pairs(spark, ("a", 0), ("c", 3)), "two", delete_where=F.col("value") == 0
    )
    table.upsert(pairs(spark, ("c", 99)), "two")
    assert collect_rows(table.read()) == [(None, 2), ("b", 2), ("c", 3)]
    assert collect_rows(
        table.lookup(pairs(spark, ("a", 7), ("c", 7), ("z", 7)), ["key"])
    ) == [("c", 3)]
    assert len(table.folders()) == (1 if interval == 2 else 3)


def test_small_upserts_do_not_rewrite_large_base_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), keys=["key"], changes_per_fold=2)
    table.replace(pairs(spark, *[(str(i), 0) for i in range(100)]))
    (base_dir,) = table.folders()
    table.upsert(pairs(spark, ("7", 1), ("8", 1)))
    table.upsert(pairs(spark, ("7", 2), ("9", 0)), delete_where=F.col("value") == 0)
    assert table.folders()[:-1] == [base_dir]
    assert collect_rows(table.read().where("key IN ('6', '7', '8', '9')")) == [
        ("6", 0),
        ("7", 2),
        ("8", 1),
    ]


def test_compaction_limits_directory_count_and_keeps_appends_idempotent(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), changes_per_fold=3)
    dir_counts = []
    for batch_id in sorted([*range(27), 8, 26]):
        table.append(pairs(spark, ("a", batch_id)), f"batch-{batch_id}")
        dir_counts.append(len(table.folders()))
    assert max(dir_counts) <= 6
    assert collect_rows(table.read(), "value") == [
        (batch_id,) for batch_id in range(27)
    ]


def test_small_batch_prunes_partitions_and_avoids_shuffling_large_table(
    spark, warehouse
):
    df = spark.range(30_000).selectExpr(
        "id AS key", "date_add(DATE '2025-04-01', int(id % 30)) AS day"
    )
    table = warehouse.table("days", ["key", "day"], period=F.col("day"))
    table.replace(df)
    batch_df = materialize(df.where("key IN (3, 33, 4)"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = table.lookup(batch_df, table.keys)
        assert (
            collect_rows(matched_df) == collect_rows(batch_df)
            and count_scanned_rows(matched_df) == 2000 + 3
        )
        assert ") Exchange" not in get_physical_plan(matched_df)
        table.upsert(batch_df)
        assert ") Exchange" not in get_physical_plan(table.read())


def test_upsert_only_table_is_read_lazily(spark, warehouse):
    table = warehouse.table("numbers", ["key"])
    tracker = spark.sparkContext.statusTracker()
    table.upsert(pairs(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(pairs(spark, ("a", 0), (None, 2)), delete_where=F.col("value") == 0)
    table.upsert(pairs(spark))

    def read_in_job_group():
        spark.sparkContext.setJobGroup("opening", "Open a table of upserts")
        return table.read()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        (df,) = run_concurrently(spark, [read_in_job_group])
    assert collect_rows(df) == [(None, 2), ("b", 1)]
    assert not tracker.getJobIdsForGroup("opening")


def test_open_table_by_path_reads_latest_version_and_rejects_uncompacted_upserts(
    spark, warehouse
):
    table = warehouse.table("numbers", ["key"])
    for value in (1, 2):
        table.replace(pairs(spark, ("a", value)))
    assert collect_rows(open_table(spark, f"{table.path}/")) == [("a", 2)]
    table.upsert(pairs(spark, ("a", 3)))
    with pytest.raises(ValueError, match="holds upserts"):
        open_table(spark, table.path)


def test_catalog_table_reflects_every_upsert(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), "merging").table("numbers", ["key"])
    other_session = spark.newSession()
    table.upsert(pairs(spark, ("z", 9)))
    assert collect_rows(other_session.table("merging.numbers")) == [("z", 9)]
    table.replace(pairs(spark, ("a", 1), ("b", 1), (None, 1)))
    for batch in ([("b", 2), (None, 2)], [("a", 0), ("b", 3)]):
        table.upsert(pairs(spark, *batch), delete_where=F.col("value") == 0)
        assert collect_rows(other_session.table("merging.numbers")) == collect_rows(
            table.read()
        )


def test_reading_missing_table_raises_unless_schema_is_provided(spark, warehouse):
    assert not warehouse.table("numbers").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table("numbers").read()
    assert (
        collect_rows(warehouse.table("numbers", schema=pairs(spark).schema).read())
        == []
    )


def test_published_tables_can_be_queried_through_the_catalog(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), database="spark_catalog.published", fmt="orc"
    )
    for value in (1, 2):
        warehouse.publish("numbers", pairs(spark, ("a", value)))
    assert collect_rows(
        spark.newSession().table("spark_catalog.published.numbers")
    ) == [("a", 2)]


def test_write_table_overwrites_managed_table(spark):
    for value in (1, 2):
        write_table(pairs(spark, ("a", value)), "managed_numbers")
    assert collect_rows(open_table(spark, "spark_catalog.default.managed_numbers")) == [
        ("a", 2)
    ]


def test_materialize_writes_to_session_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(pairs(spark, ("a", 1))).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)
