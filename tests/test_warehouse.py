"""Tests for the warehouse layers and their full and incremental loads. Malformed CSV lines are synthetic."""

import gzip
from datetime import date

import pytest

from tapmart.analytics.dashboards import compute_daily_revenue
from tapmart.plans import gold, incremental
from tapmart.plans.bronze import Bronze, ingest_csv
from tapmart.plans.runs import rebuild, refresh_dashboards
from tapmart.plans.silver import (
    build_silver,
    load_silver,
    load_trips,
    silver_by_card,
    with_integer_fare,
)
from tapmart.schemas import INT, TEXT, struct_of
from tapmart.sources.catalog import read_csv, read_source
from tapmart.sources.storage import Table, Warehouse, open_table
from tests.odd_tables import HEADER, csv_line
from tests.support import (
    at,
    make_bronze_df,
    get_physical_plan,
    make_staged_df,
    collect_rows,
    settings,
    trip,
)


def test_bronze_accounts_for_every_line_when_files_are_split_across_partitions(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    valid_lines = [
        csv_line(trip(f"{n:03d}", tap_in_name='Mill, "East" ')) for n in range(60)
    ]
    malformed_lines = ["T1,2", " ", HEADER, csv_line(trip("T2", payment_amount="1D"))]
    (landing_dir / "a.csv").write_text(
        "\r\n".join(["any header", *valid_lines, "", *malformed_lines]),
        encoding="utf-8",
    )
    (landing_dir / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{valid_lines[0]}\n".encode())
    )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        ingest_csv(str(landing_dir), warehouse)
        bronze_df = ingest_csv(str(landing_dir), warehouse)

    assert collect_rows(bronze_df, "transID", "tapInStopsName") == [
        (f"{n:03d}", 'Mill, "East" ') for n in [0, *range(60)]
    ]
    assert collect_rows(
        spark.table("bronze_quarantine"), "line", "reason", "bad_column"
    ) == [
        (" ", "field_count", None),
        ("T1,2", "field_count", None),
        (malformed_lines[3], "bad_value", "payAmount"),
        (HEADER, "bad_value", "payCardID"),
    ]
    audit_rows = collect_rows(
        Bronze(warehouse).ledger(), "file_name", "loaded_rows", "rejected_rows"
    )
    assert audit_rows == [("a.csv", 60, 4), ("b.csv.gz", 1, 0)]


@pytest.mark.parametrize(
    ("below", "names"),
    [
        ("", ["a/w1.csv", "b c+d/w1.csv"]),
        ("/*/*.csv", ["a/w1.csv", "b c+d/w1.csv"]),
        ("/a/w1.csv", ["w1.csv"]),
    ],
)
def test_same_file_name_in_different_directories_is_tracked_separately(
    warehouse, tmp_path, below, names
):
    for subdir in ("a", "b c+d"):
        (tmp_path / "landed files" / subdir).mkdir(parents=True)
        (tmp_path / "landed files" / subdir / "w1.csv").write_text(
            f"{HEADER}\n{csv_line(trip('T1'))}", "utf-8"
        )
    ingest_csv(f"{tmp_path}/landed files{below}", warehouse)
    assert collect_rows(Bronze(warehouse).ledger(), "file_name", "loaded_rows") == [
        (name, 1) for name in names
    ]


def test_silver_casts_inferred_bronze_schema_to_declared_types(spark, tmp_path):
    rows = [
        trip("R1", tap_in_name='The "Gate"', payment_amount=2500.9),
        trip("R2", corridor_id=None),
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join([HEADER, *map(csv_line, rows)]), encoding="utf-8")
    inferred_df = open_table(spark, str(path))
    assert dict(inferred_df.dtypes)["corridorID"] == "int"
    declared_df = make_bronze_df(spark, rows)
    assert collect_rows(build_silver(inferred_df, "transaction")) == collect_rows(
        build_silver(declared_df, "transaction")
    )


def test_permissive_csv_reader_keeps_malformed_records(spark, tmp_path):
    (tmp_path / "stops.csv").write_text("id,n\nT1,1\n007,many\n", encoding="utf-8")
    df = read_csv(spark, str(tmp_path), struct_of(id=TEXT, n=INT))
    assert collect_rows(df) == [("007", None, "007,many"), ("T1", 1, None)]


def test_silver_imputes_from_dropped_duplicates_but_not_from_rows_with_null_card_id(
    spark,
):
    rows = [
        trip("T1", corridor_id="3F"),
        trip(
            "T2",
            corridor_id="3F",
            corridor_name="Harbour",
            tap_in_timestamp=at("09:00"),
        ),
        trip("T3", corridor_id="3F", corridor_name="Test", card_id=None),
    ]
    silver_df = build_silver(make_bronze_df(spark, rows), "card")
    assert collect_rows(silver_df, "transaction_id", "corridor_name") == [
        ("T1", "Harbour")
    ]


def test_unresolved_nulls_are_filled_with_placeholders(spark):
    silver_df = build_silver(
        make_bronze_df(spark, [{"transaction_id": "T1", "card_id": 1}]), "transaction"
    )
    columns = (
        "corridor_id",
        "corridor_name",
        "tap_in_id",
        "tap_in_name",
        "tap_out_id",
        "tap_out_name",
        "payment_amount",
    )
    assert collect_rows(silver_df, *columns) == [
        (
            "-1",
            "Unknown Route",
            "-1",
            "Unknown Tap In Name",
            "-1",
            "Unknown Tap out Name",
            0,
        )
    ]
    assert collect_rows(gold.station_dimension(silver_df)) == [
        ("-1", "Unknown/Glitch Station", None, None)
    ]
    assert collect_rows(gold.date_dimension(silver_df)) == []


@pytest.mark.parametrize("grain", ["card", "transaction"])
def test_silver_is_independent_of_row_order_duplicates_and_partitioning(
    spark, data_dirs, grain
):
    bronze_df = read_source(spark, data_dirs["odd"], "trips_raw")
    expected = repr(collect_rows(build_silver(bronze_df, grain)))
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        shuffled_df = bronze_df.union(bronze_df).repartition(
            5, "tapOutTime", "payAmount"
        )
        assert repr(collect_rows(build_silver(shuffled_df, grain))) == expected


def test_silver_is_published_as_a_view(spark, data_dirs):
    assert (
        silver_by_card(spark, data_dirs["odd"]).count()
        == spark.sql("SELECT * FROM silver_by_card").count()
        > 0
    )


def test_silver_projection_pushes_down_filter_and_prunes_columns(spark, data_dirs):
    plan = get_physical_plan(
        load_silver(spark, data_dirs["sample"], "card", gold.CARD_COLUMNS)
    )
    assert "IsNotNull(payCardID)" in plan
    assert "tapOutStops" not in plan


def test_blocked_run_preserves_marts_and_next_unblocked_run_rebuilds_them(
    spark, warehouse
):
    def run_rebuild(*rows):
        return rebuild(make_bronze_df(spark, rows), warehouse)

    first_run = run_rebuild(trip("T1", customer_gender="X"))
    assert not first_run.failed
    assert ("silver", "built", 1, 6, 2, 0) in collect_rows(first_run.report())

    blocked_run = run_rebuild(trip("T1"), trip("T1", card_id=2), trip(None, card_id=3))
    assert blocked_run.failed
    assert ("fct_transaction", False, 1, 2) in collect_rows(blocked_run.mart_status())
    assert ("fct_transaction", "skipped", None, None, None, None) in collect_rows(
        blocked_run.report()
    )
    failures_df = (
        warehouse.table("silver_check_failures").read().where("check_name = 'unique'")
    )
    assert collect_rows(failures_df, "failure") == [
        ('{"transaction_id":"T1","n_records":2}',)
    ]

    null_timestamp_run = run_rebuild(
        trip("T1"), trip("T2", card_id=2, tap_in_timestamp=None)
    )
    assert null_timestamp_run.failed
    assert ("fct_transaction", True, 2, 0) in collect_rows(
        null_timestamp_run.mart_status()
    )


def test_refresh_builds_dashboards_from_csv_end_to_end(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "trip star"), database="refreshed")
    saturday_trip = trip(
        "T2",
        tap_in_timestamp=at("2025-05-03 10:00"),
        tap_out_id=None,
        payment_amount=2500.9,
    )
    lines = [
        HEADER,
        csv_line(trip("T1")),
        csv_line(trip("T1")),
        csv_line(saturday_trip),
        "T3,noise",
    ]
    (tmp_path / "trips.csv").write_text("\n".join(lines), encoding="utf-8")
    run = refresh_dashboards(str(tmp_path / "trips.csv"), warehouse)
    assert not run.failed
    assert collect_rows(spark.table("refreshed.bronze_quarantine"), "line") == [
        ("T3,noise",)
    ]
    assert (
        collect_rows(spark.table("refreshed.dashboards"))
        == collect_rows(warehouse.table("dashboards").read())
        == [
            ("busiest_corridors", "1", 2),
            ("busiest_stops", "S1", 2),
            ("busiest_stops", "S2", 2),
            ("daily_revenue_april", "2025-04-07", 4000),
            ("income_weekend_weekday", "weekday", 4000),
            ("income_weekend_weekday", "weekend", 2500),
        ]
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_fact_merge_is_idempotent_and_independent_of_batch_order(
    spark, warehouse, order
):
    batches = [
        [trip("T1", feed_id=9, received_at=at("09:00"), payment_amount=1.0)],
        [
            trip(txn_id, feed_id=2, received_at=at("10:00"), payment_amount=None)
            for txn_id in ("T1", "T2")
        ],
    ]
    fact_table = warehouse.table(
        "fact", incremental.TRIP_KEY, incremental.MERGED_FACT_SCHEMA
    )
    for batch_index in order:
        incremental.merge_facts(
            fact_table, make_staged_df(spark, batches[batch_index], "trip_feed")
        )
    assert collect_rows(
        fact_table.read(), "transaction_id", "payment_amount", "feed_id"
    ) == [("T1", 0, 2), ("T2", 0, 2)]


def test_feed_merge_does_not_rescan_exported_trips(
    spark, warehouse, sources, monkeypatch
):
    def upsert_spy(table, df):
        files_read.extend(df.inputFiles())
        original_upsert(table, df)

    files_read, original_upsert = [], Table.upsert
    monkeypatch.setattr(Table, "upsert", upsert_spy)
    feed_rows = [
        trip("T1", feed_id=1, received_at=at("09:00"), payment_amount=1.0),
        trip("T1", feed_id=2, received_at=at("12:00"), payment_amount=None),
        trip("T2", feed_id=None, received_at=at("09:00"), payment_amount=2.0),
        trip("T3", feed_id=3, received_at=None),
        trip("T3", feed_id=4, received_at=at("12:00"), card_id=None),
        trip("T4", feed_id=5, received_at=at("12:00")),
        trip(None, feed_id=6, received_at=at("12:00")),
    ]
    data_dir = sources(
        trips_raw=map(trip, ["T1", "T1", "T2", "T3", None]), trip_feed=feed_rows * 2
    )
    fact_df = incremental.fact_merge_upsert(spark, data_dir, warehouse)
    merged_rows = collect_rows(fact_df, "transaction_id", "payment_amount", "feed_id")
    assert merged_rows == [
        ("T1", 0, 2),
        ("T2", 2, None),
        ("T3", 4000, None),
        ("T4", 4000, 5),
    ]
    assert files_read and not [file for file in files_read if ".full." in file]


@pytest.mark.parametrize("changes_per_fold", [2, 16])
def test_fact_merge_ignores_stale_record_when_export_is_skipped(
    spark, tmp_path, changes_per_fold
):
    fact_table = Table(
        spark, str(tmp_path), incremental.TRIP_KEY, changes_per_fold=changes_per_fold
    )
    fact_table.replace(
        incremental.facts_from_export(
            with_integer_fare(make_staged_df(spark, [trip("T1")]))
        )
    )
    export_dirs = fact_table.folders()
    for feed_id in (2, 3, 1):
        batch_df = make_staged_df(
            spark, [trip("T1", feed_id=feed_id, received_at=at("09:00"))], "trip_feed"
        )
        incremental.merge_facts(fact_table, batch_df, export_dirs)
    assert collect_rows(fact_table.read(), "transaction_id", "feed_id") == [("T1", 3)]


def test_card_dimension_merge_is_idempotent(spark, warehouse):
    card_table = warehouse.table("cards", ["card_id"])
    card_table.replace(
        gold.card_dimension(
            make_staged_df(spark, [{"card_id": 1, "card_bank_name": "north"}])
        )
    )
    updates_df = gold.card_dimension(
        make_staged_df(
            spark, [{"card_id": 1, "customer_birthdate": 1990}, {"card_id": 2}]
        )
    )
    changes_df = incremental.merge_dimension(card_table, updates_df)
    assert collect_rows(changes_df) == [
        (1, "north", 1990, "updated"),
        (2, None, None, "inserted"),
    ]
    assert collect_rows(incremental.merge_dimension(card_table, updates_df)) == []


def test_restatement_deletes_date_with_no_trips_and_is_idempotent(
    spark, warehouse, sources
):
    data_dir = sources(
        trips_raw=[trip("T1"), trip("T2", tap_in_timestamp=at("2025-04-01 08:00"))]
    )
    trips_df = incremental.facts_from_export(load_trips(spark, data_dir))
    revenue_table = warehouse.table("revenue", ["date_key"])
    revenue_table.replace(compute_daily_revenue(trips_df))
    corrected_trip = trip(
        "T1",
        feed_id=1,
        received_at=at("23:00"),
        tap_in_timestamp=at("2025-04-06 08:00"),
    )
    feed_df = make_staged_df(spark, [corrected_trip], "trip_feed")

    changes_df = incremental.restate_revenue(revenue_table, trips_df, feed_df)
    assert collect_rows(changes_df) == [
        (date(2025, 4, 6), 0, 1, 0, 4000),
        (date(2025, 4, 7), 1, 0, 4000, 0),
    ]
    assert (
        collect_rows(incremental.restate_revenue(revenue_table, trips_df, feed_df))
        == []
    )
    assert collect_rows(revenue_table.read()) == [
        (date(2025, 4, 1), 1, 4000),
        (date(2025, 4, 6), 1, 4000),
    ]


def test_restatement_aggregates_only_dates_affected_by_feed(spark, warehouse, sources):
    data_dir = sources(
        trips_raw=[trip("T1"), trip("T2", tap_in_timestamp=at("2025-04-01 08:00"))]
    )
    trips_df = incremental.facts_from_export(load_trips(spark, data_dir))
    empty_table = warehouse.table(
        "revenue", ["date_key"], compute_daily_revenue(trips_df).schema
    )
    feed_df = make_staged_df(
        spark, [trip("T3", feed_id=1, received_at=at("23:00"))], "trip_feed"
    )
    assert collect_rows(
        incremental.restate_revenue(empty_table, trips_df, feed_df)
    ) == [(date(2025, 4, 7), 0, 2, 0, 8000)]
