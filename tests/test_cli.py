"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tapmart.cli import main
from tapmart.jobs import JOBS
from tests.odd_tables import HEADER, csv_line
from tests.support import at, make_df, collect_rows, trip


def test_every_job_is_listed_with_a_description_and_documented(capsys):
    assert main(["jobs"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"\[`(\w+)`\]", jobs_doc) == list(JOBS)


def test_run_saves_job_result_as_table(spark, sources):
    data_dir = sources(trips_raw=[trip("T1"), trip("T2")])
    assert (
        main(
            ["run", "income_weekend_weekday", data_dir, "--save-as", "saved_income"],
            spark,
        )
        == 0
    )
    assert collect_rows(spark.table("saved_income")) == [(False, 2, 8000, 1)]


def test_rebuild_exits_with_1_when_error_severity_check_fails(spark, tmp_path, capsys):
    landing_file = tmp_path / "trips.csv"
    target_dir = str(tmp_path / "warehouse")
    landing_file.write_text("\n".join([HEADER, csv_line(trip(None))]), encoding="utf-8")
    with pytest.raises(SystemExit, match="no bronze table"):
        main(["rebuild", "--target", target_dir], spark)
    assert main(["ingest", str(landing_file), "--target", target_dir], spark) == 0
    assert main(["rebuild", "--target", target_dir], spark) == 1
    assert "skipped" in capsys.readouterr().out


def test_profile_accepts_any_table(spark, data_dirs, tmp_path):
    table_path = f"{data_dirs['odd']}/route_stops.parquet"
    output_path = str(tmp_path / "profile")
    assert (
        main(["profile", table_path, "--estimate", "--save-to", output_path], spark)
        == 0
    )
    assert ("direction", 2) in collect_rows(
        spark.read.parquet(output_path), "column_name", "distinct_estimate"
    )


@pytest.mark.parametrize(("severity", "exit_status"), [("warn", 0), ("error", 1)])
def test_checks_are_loaded_from_config_file(
    spark, warehouse, sources, tmp_path, severity, exit_status
):
    data_dir = sources(trips_raw=[trip("T1"), trip("T2", tap_in_id="S9")])
    warehouse.table("stops").replace(make_df(spark, "stop_id string", [["S1"]]))
    config_toml = f"""
        [tables]
        bronze = "{data_dir}/trips_raw.parquet"

        [[check]]
        table = "bronze"
        test = "relationships"
        column = "tapInStops"
        severity = "{severity}"
        parent = "stops"
        arguments.key = "stop_id"
    """
    (tmp_path / "nightly.toml").write_text(config_toml, encoding="utf-8")
    assert (
        main(
            ["check", str(tmp_path / "nightly.toml"), "--target", warehouse.location],
            spark,
        )
        == exit_status
    )
    assert collect_rows(warehouse.table("nightly_failures").read(), "severity") == [
        (severity,)
    ]


@pytest.mark.parametrize(
    ("job", "exit_status"),
    [
        ("warehouse_build", 1),
        ("silver_check_suite", 1),
        ("check_not_null_bronze", 1),
        ("check_accepted_gender", 0),
    ],
)
def test_job_exits_with_1_on_error_but_not_on_warning(spark, sources, job, exit_status):
    assert (
        main(["run", job, sources(trips_raw=[trip(None, customer_gender="X")])], spark)
        == exit_status
    )


def test_builds_trip_star_schema_in_requested_format_and_prints_sorted_reports(
    spark, sources, tmp_path, capsys
):
    days = ["2025-04-09", "2025-04-02", "2025-04-30", "2025-04-11"]
    data_dir = sources(trips_raw=[trip(day, tap_in_timestamp=at(day)) for day in days])
    target_args = [str(tmp_path / "star"), "--table-format", "orc"]
    source_args = [
        "--source",
        f"{data_dir}/trips_raw.parquet",
        "--grain",
        "transaction",
    ]
    assert main(["rebuild", *source_args, "--target", *target_args], spark) == 0
    assert "dashboards" in capsys.readouterr().out and list(
        tmp_path.glob("star/fct_trip/*/*/*.orc")
    )
    assert (
        main(
            ["run", "daily_revenue_april", "/no/such/folder", "--built", *target_args],
            spark,
        )
        == 0
    )
    assert re.findall(r"2025-\d+-\d+", capsys.readouterr().out) == sorted(days)
    assert main(["report", "--month", "2025-04", "--target", *target_args], spark) == 0
    assert "16000" in capsys.readouterr().out


def test_newly_ingested_file_appears_in_view_review_and_failures_before_rebuild(
    spark, tmp_path, capsys
):
    def write_and_ingest(file_name, record):
        (tmp_path / "landing" / file_name).write_text(
            f"{HEADER}\n{csv_line(record)}", encoding="utf-8"
        )
        assert (
            main(
                ["ingest", str(tmp_path / "landing"), "--new-files", *warehouse_args],
                spark,
            )
            == 0
        )

    (tmp_path / "landing").mkdir()
    warehouse_args = ["--target", str(tmp_path / "warehouse"), "--database", "daily"]
    write_and_ingest("monday.csv", trip("T1"))
    assert (
        main(["rebuild", *warehouse_args[:2]], spark)
        == main(["view", "daily.bronze", "daily.silver_now"], spark)
        == 0
    )
    write_and_ingest("tuesday.csv", trip("T1", card_id=2))
    assert collect_rows(spark.table("daily.silver_now"), "card_id") == [(1,), (2,)]
    assert (
        main(["rebuild", "--review", *warehouse_args], spark) == 0
        and "inserted" in capsys.readouterr().out
    )
    assert (
        main(["failures", *warehouse_args], spark) == 1
        and "unique" in capsys.readouterr().out
    )
