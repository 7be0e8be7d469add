"""Tests for declarative data quality checks and data profiling."""

import json
import logging
from math import inf, nan

import pytest

from tapmart.quality.checks import Check, table_test
from tapmart.quality.profile import bronze_profile_approx, compute_drift, profile
from tapmart.quality.runner import compute_coverage, has_error, run_checks
from tapmart.quality.suites import trip_star_check_suite
from tests.support import make_df, collect_rows, connect_duckdb, trip


@table_test("at_most_per_value")
def at_most_per_value(rows, column, limit):
    return rows.groupBy(column).count().where(f"count > {limit}")


@pytest.fixture
def tables(spark):
    child_rows = [("A", "M"), ("B", "f"), ("B", "f"), (None, None), (None, "")]
    return {
        "child": make_df(spark, "stop string, gender string", child_rows),
        "parent": make_df(spark, "id string", [["A"], ["A"], [None]]),
    }


def test_each_check_detects_and_stores_expected_failures(tables, warehouse):
    cases = {
        "unique": (Check("child", "unique", "stop"), [{"stop": "B", "n_records": 2}]),
        "not_null": (
            Check("child", "not_null", "stop", where="gender IS NOT NULL"),
            [{"stop": None, "gender": ""}],
        ),
        "accepted_values": (
            Check(
                "child", "accepted_values", "gender", arguments={"values": ["M", "F"]}
            ),
            [{"gender": "", "n_records": 1}, {"gender": "f", "n_records": 2}],
        ),
        "relationships": (
            Check(
                "child",
                "relationships",
                "stop",
                parent="parent",
                arguments={"key": "id"},
            ),
            [{"stop": "B", "gender": "f"}] * 2,
        ),
        "at_most_per_value": (
            Check("parent", "at_most_per_value", "id", arguments={"limit": 2}),
            [],
        ),
    }
    failures_table = warehouse.table("failures")
    results = run_checks(
        [check for check, _ in cases.values()], tables, warehouse, "failures"
    )
    stored_failures = collect_rows(failures_table.read(), "check_name", "failure")
    for result, (name, (_, expected)) in zip(results, cases.items(), strict=True):
        assert [
            json.loads(failure)
            for check_name, failure in stored_failures
            if check_name == name
        ] == expected
        assert (result.failures, result.status) == (
            len(expected),
            "error" if expected else "pass",
        )


def test_warning_is_logged_without_error_and_passing_run_clears_failures(
    tables, warehouse, caplog
):
    failures_table = warehouse.table("failures")
    typed_failures_table = warehouse.table("failed_child_not_null_stop")
    with caplog.at_level(logging.WARNING, "tapmart"):
        results = run_checks(
            [Check("child", "not_null", "stop", "warn")], tables, warehouse, "failures"
        )
    assert collect_rows(typed_failures_table.read()) == [(None, None), (None, "")]
    assert not has_error(results)
    assert caplog.messages == ["child: not_null on stop has 2 failures"]
    run_checks(
        [Check("child", "not_null", "stop", where="gender = 'M'")],
        tables,
        warehouse,
        "failures",
    )
    assert (
        collect_rows(failures_table.read())
        == collect_rows(typed_failures_table.read())
        == []
    )


def test_coverage_counts_applicable_rows_per_check(tables):
    checks = [
        Check("child", "unique", "stop"),
        Check("child", "not_null", "stop", where="gender <> 'M'"),
    ]
    assert collect_rows(
        compute_coverage(checks, tables), "check_name", "rows_checked"
    ) == [("not_null", 3), ("unique", 3)]


def test_rejects_invalid_check_definitions(tables, warehouse):
    with pytest.raises(ValueError, match="no test is registered"):
        Check("child", "unheard_of", "stop")
    with pytest.raises(ValueError, match="severity"):
        Check("child", "unique", "stop", "fatal")
    with pytest.raises(ValueError, match="already registered"):
        table_test("unique")(at_most_per_value)
    with pytest.raises(ValueError, match="label"):
        run_checks(
            [Check("child", "unique", "stop")] * 2, tables, warehouse, "failures"
        )


def test_trip_star_suite_reports_failures_only_for_invalid_trips(spark, sources):
    invalid_trips = [
        trip("T2", tap_in_timestamp=None),
        trip("T3", customer_gender="x", corridor_id=None),
    ]
    report_df = trip_star_check_suite(
        spark, sources(trips_raw=[trip("T1"), trip("T1"), *invalid_trips])
    )
    assert report_df.count() == 22
    assert collect_rows(report_df.where("failures > 0")) == [
        ("fct_trip", "accepted_values", "customer_gender", "warn", 1, "warn"),
        ("fct_trip", "not_null", "date_key", "error", 1, "error"),
    ]


def test_profile_supports_arbitrary_schemas(spark):
    card_id = 9244573401857436
    rows = [
        (1.0, card_id, "", True),
        (2.0, card_id, "b", None),
        (nan, card_id, None, None),
        (inf, None, "b", None),
    ]
    df = make_df(spark, "`a.b` double, value long, place string, flag boolean", rows)
    assert {row[0]: tuple(row)[2:] for row in profile(df).collect()} == {
        "a.b": (
            4,
            1.0,
            1.0,
            4,
            True,
            1.0,
            2.0,
            1.5,
            1.5,
            0.5,
            pytest.approx(0.5**0.5),
            None,
            None,
        ),
        "value": (
            4,
            0.75,
            0.25,
            1,
            False,
            card_id,
            card_id,
            pytest.approx(card_id, rel=1e-15),
            card_id,
            0.0,
            0.0,
            None,
            None,
        ),
        "place": (4, 0.75, 0.5, 2, False, *[None] * 6, "", "b"),
        "flag": (4, 0.25, 0.25, 1, False, *[None] * 6, "true", "true"),
    }


def test_drift_is_zero_for_identical_distributions_and_one_for_disjoint(spark):
    baseline_df = make_df(spark, "same string, other int", [("a", 1), (None, 2)])
    current_df = make_df(
        spark, "other int, same string", [(3, "a"), (3, "a"), (None, None), (3, None)]
    )
    assert collect_rows(compute_drift(baseline_df, current_df)) == [
        ("other", 0.0, 0.25, 1, 2, 1.0),
        ("same", 0.5, 0.5, 0, 0, 0.0),
    ]


def test_approximate_profile_is_within_tolerance_of_exact_statistics(spark, data_dir):
    bronze = connect_duckdb(data_dir).table("trips_raw")
    profiles = {
        row.column_name: row for row in bronze_profile_approx(spark, data_dir).collect()
    }
    assert sorted(profiles) == sorted(bronze.columns)
    for name, values in zip(
        bronze.columns, zip(*bronze.fetchall(), strict=True), strict=True
    ):
        row = profiles[name]
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        [(distinct_count,)] = bronze.aggregate(f"count(DISTINCT {name})").fetchall()
        assert row.distinct_estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
        numbers = [
            float(value)
            for value in values
            if isinstance(value, int | float) and abs(value) < inf
        ]
        assert (row.min_number, row.max_number) == (
            min(numbers, default=None),
            max(numbers, default=None),
        )
        assert row.median_estimate in (numbers or [None])
        assert sum(number < row.median_estimate for number in numbers) <= 0.51 * len(
            numbers
        )
        assert sum(number > row.median_estimate for number in numbers) <= 0.51 * len(
            numbers
        )
