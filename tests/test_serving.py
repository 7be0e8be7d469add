"""Tests for the serving layer: reports that avoid scanning bronze, persistent catalog tables and live views."""

import re
from datetime import date

import pytest

from tapmart.analytics.monthly import build_monthly_report
from tapmart.jobs import JOBS
from tapmart.plans.publishing import warehouse_catalog_publish
from tapmart.plans.review import diff_rebuild
from tapmart.plans.runs import rebuild
from tapmart.plans.silver import (
    PrebuiltSource,
    build_silver,
    load_trips,
    publish_silver_view,
)
from tapmart.sources.catalog import read_source, write_table
from tapmart.sources.storage import Warehouse
from tapmart.specs import spec_sql
from tests.support import (
    assert_matches_sql,
    at,
    make_bronze_df,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
    settings,
    trip,
)


@pytest.fixture(scope="module")
def built(spark, data_dirs, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trip_star")))
    rebuild(read_source(spark, data_dirs["odd"], "trips_raw"), warehouse, "transaction")
    return PrebuiltSource(data_dirs["odd"], warehouse)


def test_prebuilt_source_rejects_warehouse_without_trip_star(warehouse):
    with pytest.raises(FileNotFoundError, match="no trip star"):
        PrebuiltSource("/no/such/folder", warehouse)


def test_trips_from_stored_silver_match_trips_from_source(spark, built):
    assert repr(collect_rows(load_trips(spark, built))) == repr(
        collect_rows(load_trips(spark, str(built)))
    )


def test_april_revenue_scans_only_april_partitions(spark, built):
    april_df = JOBS["daily_revenue_april"](spark, built)
    n_trips = built.warehouse.table("fct_trip").read().count()
    assert (
        0
        < count_scanned_rows(april_df)
        == sum(trips for (trips,) in collect_rows(april_df, "trips"))
        < n_trips
    )


def test_monthly_report_is_sorted_and_single_month_matches_full_report(built):
    full_df = build_monthly_report(built.warehouse)
    may_df = build_monthly_report(built.warehouse, date(2025, 5, 9))
    assert count_scanned_rows(may_df) < count_scanned_rows(full_df)
    rows = full_df.collect()
    assert rows == sorted(rows, key=lambda row: row[:2])
    assert (
        may_df.collect()
        == [row for row in rows if row.month_start == date(2025, 5, 1)]
        != []
    )


def test_revenue_with_many_duplicate_ids_shuffles_full_rows_only_for_ties(
    spark, sample
):
    with settings(spark, {"spark.tapmart.maxBroadcastBytes": 0}):
        income_df = JOBS["income_weekend_weekday"](spark, sample)
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(income_df), re.MULTILINE
    )
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")
    assert_matches_sql(income_df, spec_sql("income_weekend_weekday"), sample)


@pytest.mark.parametrize("grain", ["card", "transaction"])
def test_silver_view_reflects_bronze_inserts_and_deduplicates_by_key(
    spark, data_dirs, warehouse, grain
):
    bronze_table, view_name = (
        f"{warehouse.named().database}.{name}" for name in ("bronze", "silver")
    )
    raw_df = read_source(spark, data_dirs["odd"], "trips_raw")
    feed_df = read_source(spark, data_dirs["odd"], "trip_feed").select(*raw_df.columns)
    write_table(raw_df, bronze_table)
    initial_rows = collect_rows(
        publish_silver_view(spark, bronze_table, view_name, grain)
    )
    assert repr(initial_rows) == repr(collect_rows(build_silver(raw_df, grain)))
    expected = repr(collect_rows(build_silver(raw_df.union(feed_df), grain)))
    for batch_df in (feed_df, raw_df):
        batch_df.write.insertInto(bronze_table)
        assert repr(collect_rows(spark.table(view_name))) == expected


@pytest.mark.parametrize("grain", ["card", "transaction"])
def test_silver_view_imputes_either_or_both_columns_with_one_join_per_pair(
    spark, warehouse, grain
):
    bronze_table, view_name = (
        f"{warehouse.named().database}.{name}" for name in ("bronze", "silver")
    )
    cases = {
        ("R1", "One"): ("R1", "One"),
        ("R2", "Two"): ("R2", "Two"),
        ("", "Blank"): ("", "Blank"),
        ("R1", None): ("R1", "One"),
        ("", None): ("", "Blank"),
        ("R0", None): ("R0", "Unknown Route"),
        (None, "Two"): ("R2", "Two"),
        (None, ""): ("-1", ""),
        (None, None): ("R1", "Two"),
    }
    rows = [
        trip(f"T{n}", card_id=n, corridor_id=key, corridor_name=name)
        for n, (key, name) in enumerate(cases)
    ]
    write_table(
        make_bronze_df(
            spark, [*rows, *rows, trip(None, card_id=None, corridor_id="R9")]
        ),
        bronze_table,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        silver_df = publish_silver_view(spark, bronze_table, view_name, grain)
        assert (
            re.findall(
                r"^\(\d+\) (\w+Join)", get_physical_plan(silver_df), re.MULTILINE
            )
            == ["SortMergeJoin"] * 3
        )
        corridors = collect_rows(silver_df, "card_id", "corridor_id", "corridor_name")
    assert corridors == [(n, *pair) for n, pair in enumerate(cases.values())]


def test_new_session_reads_gold_and_typed_failure_tables_from_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "served")
    rebuild(make_bronze_df(spark, [trip("T1", customer_gender="X")]), warehouse)
    new_session = spark.newSession()
    assert collect_rows(
        new_session.table("served.fct_transaction"), "transaction_id", "date_key"
    ) == [("T1", date(2025, 4, 7))]
    assert collect_rows(
        new_session.table("served.failed_silver_accepted_values_customer_gender")
    ) == [("X", 1)]
    null_bank_df = new_session.table("served.failed_silver_not_null_card_bank_name")
    assert null_bank_df.dtypes == new_session.table(
        "served.silver"
    ).dtypes and null_bank_df.first().tap_in_timestamp == at("08:00")

    rebuild(make_bronze_df(spark, []), warehouse)
    assert new_session.table("served.failed_silver_not_null_card_bank_name").isEmpty()
    assert (
        new_session.table("served.fct_transaction").isEmpty()
        and warehouse.table("silver").read().isEmpty()
    )


def test_publishes_all_tables_in_configured_database_and_format(
    spark, data_dirs, tmp_path
):
    data_dictionary_df = warehouse_catalog_publish(
        spark, data_dirs["odd"], Warehouse(spark, str(tmp_path), "whole", "orc")
    )
    assert_matches_sql(
        data_dictionary_df, spec_sql("warehouse_catalog_publish"), data_dirs["odd"]
    )
    for (name,) in set(collect_rows(data_dictionary_df, "table_name")):
        assert spark.catalog.getTable(f"whole.{name}").description
    assert list(tmp_path.rglob("*.orc")) and not list(tmp_path.rglob("*.parquet"))


def test_diff_rebuild_stores_old_and_new_values_without_modifying_marts(
    spark, warehouse
):
    rebuild(make_bronze_df(spark, [trip("T1")]), warehouse)
    changes_df = diff_rebuild(
        make_bronze_df(spark, [trip("T1", tap_out_id="S3", payment_amount=0.0)]),
        warehouse,
    )
    assert collect_rows(changes_df) == [
        ("dim_station", "S2", "deleted", None),
        ("dim_station", "S3", "inserted", None),
        ("fct_transaction", "1", "updated", "payment_amount,tap_out_id"),
    ]
    assert collect_rows(
        warehouse.table("fct_transaction").read(), "payment_amount"
    ) == [(4000,)]
    stored_changes_df = warehouse.table("fct_transaction_changes").read()
    assert collect_rows(
        stored_changes_df, "old.payment_amount", "new.payment_amount"
    ) == [(4000, 0)]
