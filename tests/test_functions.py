"""Tests for column expressions, using hand-computed expected values."""

from datetime import date
from math import inf, nan

import pytest

from tapmart.functions.columns import most_frequent, sql_name, sql_string_literal
from tapmart.functions.csv_text import split_fields, infer_value_type
from tapmart.functions.fares import fare_to_int
from tapmart.functions.geo import haversine_distance_m
from tapmart.functions.names import normalize_name, edit_similarity
from tapmart.functions.times import (
    floor_to_minutes,
    is_weekend,
    seconds_between,
    week_start,
)
from tests.support import at, make_df


def evaluate_expression(spark, columns, rows, expression):
    return [
        row[0] for row in make_df(spark, columns, rows).select(expression).collect()
    ]


def test_fare_to_int_truncates_and_defaults_invalid_values_to_zero(spark):
    cases = {
        3.7: 3,
        -3.7: -3,
        2147483647.9: 2147483647,
        2147483648.0: 0,
        nan: 0,
        -inf: 0,
        None: 0,
    }
    assert evaluate_expression(
        spark, "fare double", zip(cases), fare_to_int("fare")
    ) == list(cases.values())


def test_is_weekend_and_week_start_use_monday_based_weeks(spark):
    days = [
        [date(2023, 3, 31)],
        [date(2023, 4, 1)],
        [date(2023, 4, 2)],
        [date(2023, 4, 3)],
        [None],
    ]
    assert evaluate_expression(spark, "day date", days, is_weekend("day")) == [
        False,
        True,
        True,
        False,
        None,
    ]
    assert evaluate_expression(spark, "day date", days, week_start("day")) == [
        *[date(2023, 3, 27)] * 3,
        date(2023, 4, 3),
        None,
    ]


def test_timestamp_ntz_functions_ignore_dst_transition(spark):
    columns = "a timestamp_ntz, b timestamp_ntz"
    rows = [(at("2025-03-30 01:30"), at("2025-03-30 02:47:00.5"))]
    assert evaluate_expression(spark, columns, rows, seconds_between("a", "b")) == [
        77 * 60 + 0.5
    ]
    assert evaluate_expression(spark, columns, rows, floor_to_minutes("b", 15)) == [
        at("2025-03-30 02:45")
    ]


def test_haversine_distance_handles_antimeridian_and_antipodes(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (90.0, 0.0, 90.0, 77.0),
    ]
    distances = evaluate_expression(
        spark,
        "a double, b double, c double, d double",
        pairs,
        haversine_distance_m(("a", "b"), ("c", "d")),
    )
    assert distances == pytest.approx([111_194.9, 20_015_086.8, 0], abs=0.5)


def test_split_fields_splits_on_unquoted_commas(spark):
    cases = {
        "a,,c": ["a", "", "c"],
        ",": ["", ""],
        '"a,b"," x ",""': ["a,b", " x ", ""],
        '"say ""hi""",z': ['say "hi"', "z"],
        'a,"cut, short': ["a", '"cut, short'],
    }
    assert evaluate_expression(
        spark, "line string", zip(cases), split_fields("line")
    ) == list(cases.values())


def test_split_fields_handles_very_long_quoted_field(spark):
    text = 'ab"",' * 20_000
    assert evaluate_expression(
        spark, "line string", [[f'"{text}",z']], split_fields("line")
    ) == [['ab",' * 20_000, "z"]]


def test_infer_value_type_requires_strict_number_and_timestamp_formats(spark):
    cases = {
        "": "empty",
        "007": "int",
        "-2147483648": "int",
        "2147483648": "bigint",
        "9" * 19: "text",
        "-1.50": "decimal",
        "T1": "text",
        "1D": "text",
        "1e3": "text",
        " 1": "text",
        "1.": "text",
        "١": "text",
        "2024-02-29 23:59:59": "time",
        "2025-02-29 10:00:00": "text",
        "2025-03-01": "text",
    }
    assert evaluate_expression(
        spark, "text string", zip(cases), infer_value_type("text")
    ) == list(cases.values())


def test_name_normalization_and_edit_similarity(spark):
    names = ["Évry  Gate", "E\u0301VRY-gate ", "Ｅｖｒｙ\u00a0Gate", "?!", None]
    assert evaluate_expression(
        spark, "name string", zip(names), normalize_name("name")
    ) == [*["evry gate"] * 3, None, None]
    pairs = [("gate", "gate"), ("gate", "late"), ("gate", None)]
    assert evaluate_expression(
        spark, "a string, b string", pairs, edit_similarity("a", "b")
    ) == [1.0, 0.75, 0.0]


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    rows = [("c", 5), ("b", 5), ("a", 4), ("_", None)]
    assert evaluate_expression(
        spark, "value string, n long", rows, most_frequent("value", "n")
    ) == ["b"]


def test_sql_identifiers_and_string_literals_round_trip(spark):
    special_chars = "it's a\\n `b`.c"
    assert spark.sql(
        f"SELECT {sql_string_literal(special_chars)} AS {sql_name(special_chars)}"
    ).first().asDict() == {special_chars: special_chars}
