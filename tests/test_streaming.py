"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapmart.jobs import JOBS
from tapmart.plans.bronze import ingest_csv
from tapmart.plans.silver import load_records
from tapmart.sources.catalog import read_source
from tapmart.sources.files import glob
from tapmart.sources.storage import Table, Warehouse
from tapmart.streaming import layers, monitor, ridership, trips
from tapmart.streaming.live import load_live_records
from tests.odd_tables import HEADER, csv_line, make_edge_case_tables
from tests.support import (
    at,
    distinct_rows,
    make_staged_df,
    collect_rows,
    make_source_table,
    connect_duckdb,
    trip,
    write_sources,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def build_live_table(name, spark, data_dir, warehouse):
    feed_df = load_live_records(spark, data_dir)
    if name == "stream_silver_cleaning":
        return layers.live_silver(feed_df, load_records(spark, data_dir), warehouse)
    if name == "stream_quality_monitor":
        return monitor.live_quality_report(
            feed_df, read_source(spark, data_dir, "stop_register"), warehouse
        )
    builders = {
        "stream_trip_upsert": trips.live_trips,
        "stream_unclosed_trips": trips.live_unclosed_trips,
        "stream_daily_revenue": trips.live_revenue,
        "stream_stop_crowding": ridership.live_crowding,
        "stream_card_sessions": ridership.live_sessions,
    }
    return builders[name](feed_df, warehouse)


def write_feed_file(data_dir, name, rows):
    folder = data_dir / "trip_feed.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_source_table("trip_feed", rows), folder / f"{name}.parquet")


def fail_before_commit(live_table):
    """Fail the next micro-batch after it is written but before it is committed, so a restart replays it."""

    def write_then_fail(batch_df, batch_id):
        live_table.write(batch_df, batch_id)
        raise OSError("connection lost")

    with pytest.raises(StreamingQueryException, match="connection lost"):
        replace(live_table, write=write_then_fail).catch_up()


def run_with_a_failure(spark, name, folder):
    """Stream the edge-case feed as three files: one succeeds, one fails before commit, and one follows the restart."""
    tables = make_edge_case_tables()
    feed_rows = tables["trip_feed"]
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    data_dir = write_sources(folder, **tables | {"trip_feed": None})
    write_feed_file(folder, "first", feed_rows[0::3])
    JOBS[name](spark, data_dir, warehouse.location)
    write_feed_file(folder, "second", feed_rows[1::3])
    fail_before_commit(build_live_table(name, spark, data_dir, warehouse))
    write_feed_file(folder, "third", feed_rows[2::3])
    return JOBS[name](spark, data_dir, warehouse.location), warehouse


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    with ThreadPoolExecutor() as pool:
        yield {
            name: pool.submit(
                run_with_a_failure,
                spark.newSession(),
                name,
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMING_JOBS
        }


def test_records_with_null_card_id_are_quarantined_exactly_once(restarted, data_dirs):
    _, warehouse = restarted["stream_silver_cleaning"].result()
    expected = connect_duckdb(data_dirs["odd"]).sql(
        "SELECT DISTINCT feed_id FROM trip_feed WHERE payCardID IS NULL"
    )
    assert collect_rows(
        warehouse.table("silver_live_quarantine").read(), "feed_id"
    ) == sorted(expected.fetchall())


def test_quality_check_failures_are_stored_exactly_once(restarted, data_dirs):
    report_df, warehouse = restarted["stream_quality_monitor"].result()
    failures = warehouse.table("feed_check_failures").read().collect()
    source_feed_ids = distinct_rows(data_dirs["odd"], "feed_id", table="trip_feed")
    assert len(failures) == len({(row.feed_id,) for row in failures} & source_feed_ids)
    for check in ("null_transaction", "null_card", "bad_gender", "unknown_stop"):
        assert (
            sum(row[check] for row in failures)
            == sum(count for (count,) in collect_rows(report_df, check))
            > 0
        )


def test_correction_is_applied_once_when_batch_fails_between_table_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_revenue_stream():
        return trips.live_revenue(
            load_live_records(spark, str(tmp_path)), warehouse
        ).catch_up()

    def upsert_revenue_or_fail(table, *args, **kwargs):
        if not table.path.endswith("revenue_live"):
            raise OSError("connection lost")
        original_upsert(table, *args, **kwargs)

    original_upsert = Table.upsert
    write_feed_file(tmp_path, "first", [trip("T1", feed_id=1, received_at=at("09:00"))])
    run_revenue_stream()
    write_feed_file(
        tmp_path,
        "second",
        [trip("T1", feed_id=2, received_at=at("10:00"), corridor_id="3F")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(Table, "upsert", upsert_revenue_or_fail)
        run_revenue_stream()
    assert collect_rows(run_revenue_stream(), "corridor_id", "trips", "revenue") == [
        ("3F", 1, 4000)
    ]


def test_late_arriving_tap_merges_two_existing_sessions(spark, warehouse, tmp_path):
    for i, times in enumerate([("08:00", "10:00", "11:00:01"), ("09:00",)]):
        write_feed_file(
            tmp_path, i, [trip(time, tap_in_timestamp=at(time)) for time in times]
        )
    sessions = ridership.live_sessions(
        load_live_records(spark, str(tmp_path), files_per_batch=1), warehouse
    )
    assert collect_rows(sessions.catch_up()) == [
        (1, at("08:00"), at("10:00"), 3),
        (1, at("11:00:01"), at("11:00:01"), 1),
    ]


def test_session_extends_across_midnight_and_multiple_days(spark, warehouse, tmp_path):
    tap_times = [at("23:30") + timedelta(hours=n) for n in range(75)]
    for i, times in enumerate(
        [tap_times[1:2], tap_times[2:74], tap_times[74:], tap_times[:1]]
    ):
        write_feed_file(
            tmp_path, i, [trip(str(time), tap_in_timestamp=time) for time in times]
        )
        sessions_df = ridership.live_sessions(
            load_live_records(spark, str(tmp_path)), warehouse
        ).catch_up()
    assert collect_rows(sessions_df) == [(1, tap_times[0], tap_times[-1], 75)]


def test_session_batch_writes_one_file_per_date_partition(spark, warehouse, tmp_path):
    days = [at("08:00") + timedelta(days=n) for n in range(2)]
    write_feed_file(
        tmp_path,
        "all",
        [
            trip("T", card_id=card, tap_in_timestamp=day)
            for card in range(30)
            for day in days
        ],
    )
    sessions_df = ridership.stream_card_sessions(spark, str(tmp_path), warehouse)
    assert collect_rows(sessions_df) == [
        (card, day, day, 1) for card in range(30) for day in days
    ]
    assert len(sessions_df.inputFiles()) == len(days)


def test_sessions_ignore_incomplete_taps_duplicates_and_empty_batches(
    spark, warehouse, tmp_path
):
    incomplete_taps = [
        trip(None),
        trip("T3", card_id=None),
        trip("T4", tap_in_timestamp=None),
    ]
    for i, rows in enumerate(
        [[], [trip("T1"), trip("T1"), trip("T2")], [trip("T1"), *incomplete_taps]]
    ):
        write_feed_file(tmp_path, i, rows)
    sessions = ridership.live_sessions(
        load_live_records(spark, str(tmp_path), files_per_batch=1), warehouse
    )
    assert collect_rows(sessions.catch_up()) == [(1, at("08:00"), at("08:00"), 2)]


def test_directory_and_listing_counts_stay_bounded_across_micro_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    def glob_spy(session, pattern):
        glob_calls.append(pattern)
        return glob(session, pattern)

    glob_calls, scratch_dir = [], tmp_path / "scratch"
    monkeypatch.setattr("tapmart.sources.storage.glob", glob_spy)
    monkeypatch.setattr(
        "tapmart.sources.scratch.shared_root", lambda _: str(scratch_dir)
    )
    for i in range(18):
        write_feed_file(tmp_path, i, [trip(f"T{i}", feed_id=i)])
    feed_df = load_live_records(spark, str(tmp_path), files_per_batch=1)
    live_table = layers.live_silver(
        feed_df, make_staged_df(spark, [trip("T0")]), warehouse
    )
    scratch_paths_before = set(scratch_dir.glob("*/*"))
    live_table.start().awaitTermination()
    assert len(glob_calls) == 2 and set(scratch_dir.glob("*/*")) == scratch_paths_before
    assert len(live_table.table.folders()) == 3
    assert collect_rows(live_table.table.read(), "feed_id") == [(i,) for i in range(18)]


def test_landing_files_are_ingested_exactly_once_after_failure(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The malformed last line is synthetic test data.
    csv_text = "\n".join(
        [HEADER, csv_line(trip("T1")), csv_line(trip("T1")), "", "noise"]
    )
    (landing_dir / "a.csv").write_text(csv_text, encoding="utf-8")
    fail_before_commit(layers.live_bronze(str(landing_dir), warehouse))
    (landing_dir / "b.csv").write_text(csv_text, encoding="utf-8")
    for _ in range(2):
        audit_df = layers.ingest_new_files(str(landing_dir), warehouse)
        assert collect_rows(audit_df) == [
            (name, 2, 1, at("08:00"), at("08:00")) for name in ("a.csv", "b.csv")
        ]


def test_streaming_ingestion_is_rejected_after_full_load(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER, encoding="utf-8")
    ingest_csv(str(tmp_path / "a.csv"), warehouse)
    with pytest.raises(ValueError, match="loaded in full"):
        layers.ingest_new_files(str(tmp_path), warehouse)
