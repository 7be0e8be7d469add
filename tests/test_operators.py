"""Tests for the generic operators, using hand-computed and brute-force expected results."""

from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapmart.operators.as_of import join_as_of
from tapmart.operators.csv_records import parse_lines
from tapmart.operators.dedup import keep_first_of_few
from tapmart.operators.ordered import (
    OrderedRows,
    following,
    greatest_before,
    least_before,
    previous,
    sum_before,
    total,
)
from tapmart.operators.peer_fill import PeerFill
from tapmart.operators.proximity import join_within_radius
from tapmart.operators.quantiles import compute_distribution, median, percentile
from tapmart.operators.ranking import top_k
from tapmart.operators.reshape import conform, conform_repeated
from tapmart.operators.timeline import (
    count_in_forward_window,
    compute_hourly_peak_concurrency,
)
from tapmart.schemas import INT, TEXT, TIME, struct_of
from tests.support import (
    at,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_rows,
    settings,
)

COLUMN_PAIRS = {"id": "name", "name": "id"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys (a third of the rows each), many small keys and some null values."""
    rng = Random(3)
    rows = [
        (rng.choice([0, 1, rng.randrange(400)]), n, rng.choice([None, *range(50)]))
        for n in range(3000)
    ]
    return make_df(spark, "key int, place int, value int", rows)


@pytest.fixture(autouse=True)
def small_keys_can_be_hot(spark):
    with settings(spark, {"spark.tapmart.minHotRows": 1}):
        yield


@pytest.mark.parametrize(
    ("broadcast_limit", "min_hot_rows"),
    [(10**6, 1), (5000, 1), (0, 5000), (0, 1)],
    ids=["few repeats", "many repeats", "a huge table", "a huge table with a hot key"],
)
def test_all_dedup_strategies_keep_first_row_per_key(
    spark, skewed, broadcast_limit, min_hot_rows
):
    first_row_by_key = {}
    for key, value, position in collect_rows(skewed, "key", "value", "place"):
        first_row_by_key.setdefault(key, (key, position, value))
    limits = {
        "spark.tapmart.maxBroadcastBytes": broadcast_limit,
        "spark.tapmart.minHotRows": min_hot_rows,
    }
    with settings(spark, limits):
        deduped_df = keep_first_of_few(
            skewed.union(skewed.where("key = 7")), ["key"], ["value", "place"]
        )
    assert collect_rows(deduped_df) == sort_rows(first_row_by_key.values())
    assert ("BroadcastExchange" in get_physical_plan(deduped_df)) == (
        broadcast_limit == 10**6
    )
    assert ("REPARTITION_BY_COL" in get_physical_plan(deduped_df)) == (
        min_hot_rows == 5000
    )


def test_ordered_rows_measures_match_native_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    native_exprs = {
        previous: F.lag("value").over(window),
        following: F.lead("value").over(window),
        greatest_before: F.max("value").over(preceding_window),
        least_before: F.min("value").over(preceding_window),
        sum_before: F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        total: F.sum("value").over(Window.partitionBy("key")),
    }
    measures = {measure.__name__: measure("value") for measure in native_exprs}
    actual_df = (
        OrderedRows.of(skewed, ["key"], ["place"]).with_measures(**measures).rows()
    )
    assert collect_rows(actual_df) == collect_rows(
        skewed.select("*", *native_exprs.values())
    )


def test_ordered_rows_measures_span_runs_emptied_by_filter(skewed):
    selective_filter = F.col("value") == 7
    actual_df = (
        OrderedRows.of(skewed, ["key"], ["place"])
        .where(selective_filter)
        .with_measures(last=previous("place"))
        .rows()
    )
    expected_df = skewed.where(selective_filter).select(
        "*", F.lag("place").over(Window.partitionBy("key").orderBy("place"))
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_ordered_rows_splits_only_hot_keys_into_small_runs(skewed):
    run_sizes = Counter(
        collect_rows(OrderedRows.of(skewed, ["key"], ["place"]).runs, "key", "_run")
    )
    assert max(run_sizes.values()) < 300
    assert {key for key, run in run_sizes if run is not None} == {0, 1}


def test_quantiles_are_exact(skewed):
    values_by_key = {}
    for key, value in collect_rows(skewed.where("value IS NOT NULL"), "key", "value"):
        values_by_key.setdefault(key, []).append(value)
    quantiles_df = (
        compute_distribution(skewed, ["key"], "value")
        .groupBy("key")
        .agg(percentile("value", 90), median("value"))
    )
    assert collect_rows(quantiles_df) == [
        (key, values[(len(values) * 9 - 1) // 10], np.median(values))
        for key, values in values_by_key.items()
    ]


def test_join_as_of_matches_latest_change_at_or_before_event(spark):
    events_df = make_df(
        spark,
        "key int, at int, serial int",
        [(1, 4, 0), (1, 5, 0), (1, 8, 0), (1, 9, 0), (2, 9, 0)],
    )
    bank_changes = [(1, 5, 2, "b"), (1, 5, 1, "z"), (1, 9, 3, None)]
    changes_df = make_df(
        spark, "key int, at int, serial int, bank string", bank_changes
    )
    joined_df = join_as_of(events_df, changes_df, "key", "at", "serial")
    assert collect_rows(joined_df, "key", "at", "bank") == [
        (1, 4, None),
        (1, 5, "b"),
        (1, 8, "b"),
        (1, 9, None),
        (2, 9, None),
    ]


@pytest.mark.parametrize(
    ("match_nulls", "lacking_both"), [(True, ("R1", "Two")), (False, (None, None))]
)
def test_peer_fill_imputes_all_null_pair_only_with_match_nulls(
    spark, match_nulls, lacking_both
):
    pairs = [
        ("R1", "One"),
        ("R1", None),
        (None, "One"),
        (None, None),
        ("R2", "Two"),
        (None, "Two"),
    ]
    df = make_df(
        spark,
        "row int, id string, name string",
        [(row_id, *pair) for row_id, pair in enumerate(pairs)],
    )
    filled_pairs = [
        row[1:]
        for row in collect_rows(PeerFill.learn(df, COLUMN_PAIRS, match_nulls).apply(df))
    ]
    assert filled_pairs == [*[("R1", "One")] * 3, lacking_both, *[("R2", "Two")] * 2]


@pytest.mark.parametrize("broadcast_limit", [10**6, -1])
def test_peer_fill_matches_window_max(spark, skewed, broadcast_limit):
    df = skewed.selectExpr(
        "place", "string(nullif(key, 1)) AS id", "string(value) AS name"
    )
    expected_exprs = [
        F.coalesce(column, F.max(column).over(Window.partitionBy(key)))
        for column, key in COLUMN_PAIRS.items()
    ]
    config_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.tapmart.maxBroadcastBytes",
    )
    with settings(spark, dict.fromkeys(config_keys, broadcast_limit)):
        filled_df = PeerFill.learn(df, COLUMN_PAIRS).apply(df)
        assert collect_rows(filled_df) == collect_rows(
            df.select("place", *expected_exprs)
        )
        assert ("BroadcastExchange" in get_physical_plan(filled_df)) == (
            broadcast_limit > 0
        )


@pytest.mark.parametrize("build", [conform, conform_repeated])
def test_conform_aggregates_each_attribute_independently(spark, build):
    rows = [("S1", "b", 1.0), ("S1", "a", 2.0), ("S2", None, None), (None, "z", 9.0)]
    dimension_df = build(
        make_df(spark, "id string, name string, lat double", rows),
        "id",
        ["name", "lat"],
    )
    assert collect_rows(dimension_df) == [("S1", "b", 2.0), ("S2", None, None)]


def test_top_k_breaks_ties_deterministically(spark):
    df = make_df(spark, "id string, n int", [("c", 5), ("b", 5), ("a", 1), ("d", 9)])
    assert collect_rows(top_k(df, "n", "id", 2)) == [(1, "d", 9), (2, "b", 5)]


def test_forward_window_counts_and_peak_concurrency_match_brute_force(spark):
    rng = Random(5)
    starts = [
        at("22:00") + timedelta(minutes=5 * rng.randrange(50)) for _ in range(120)
    ]
    intervals = [
        (start, start + timedelta(minutes=rng.choice([5, 15, 60, 200])))
        for start in starts
    ]
    df = make_df(
        spark,
        "key int, start timestamp_ntz, end timestamp_ntz",
        [(1, *interval) for interval in intervals],
    )

    expected_counts = {
        time: sum(time <= other < time + timedelta(minutes=15) for other in starts)
        for time in starts
    }
    assert (
        dict(
            collect_rows(
                count_in_forward_window(df, "key", "start", 15), "start", "ahead"
            )
        )
        == expected_counts
    )

    expected_peaks = Counter()
    for time in starts:
        expected_peaks |= Counter(
            {
                time.replace(minute=0): sum(
                    start <= time < end for start, end in intervals
                )
            }
        )
    assert (
        dict(
            collect_rows(
                compute_hourly_peak_concurrency(df, "key", "start", "end"),
                "hour",
                "peak",
            )
        )
        == expected_peaks
    )


def test_join_within_radius_matches_across_antimeridian_and_pole(spark):
    points = [("line", 10.0, 179.9995), ("pole", 89.9995, 20.0), ("alone", 0.0, 0.0)]
    places = [
        ("line", 10.0, -179.9995),
        ("pole", 89.9995, -160.0),
        ("too far", 0.0, 0.0023),
    ]
    points = make_df(spark, "point string, lat double, lon double", points)
    places = make_df(spark, "place string, y double, x double", places)
    joined_df = join_within_radius(
        points, ("lat", "lon"), places, ("y", "x"), 250, "left"
    )
    assert collect_rows(joined_df, "point", "place") == [
        ("alone", None),
        ("line", "line"),
        ("pole", "pole"),
    ]


def test_parse_lines_reports_first_invalid_field_and_invalid_count(spark):
    # The malformed lines are synthetic test data.
    lines = ["007,1,2025-04-07 08:00:00", '"",,', "T1,x,2025-04-31 08:00:00", "T1,2"]
    parsed_df = parse_lines(
        make_df(spark, "no int, line string", enumerate(lines)),
        struct_of(id=TEXT, n=INT, at=TIME),
    )
    assert collect_rows(
        parsed_df,
        "no",
        "id",
        "n",
        "at",
        "n_fields",
        "bad_fields",
        "reason",
        "bad_column",
    ) == [
        (0, "007", 1, at("08:00"), 3, 0, None, None),
        (1, None, None, None, 3, 0, None, None),
        (2, "T1", None, None, 3, 2, "bad_value", "n"),
        (3, "T1", 2, None, 2, 0, "field_count", None),
    ]


def test_peer_fill_skips_join_for_complete_rows_when_lookup_exceeds_broadcast_limit(
    spark,
):
    df = make_df(spark, "id string, name string", [("R1", "One"), ("R1", None)]).toDF(
        *COLUMN_PAIRS
    )
    with settings(spark, {"spark.tapmart.maxBroadcastBytes": 0}):
        peer_fill = PeerFill.learn(df, COLUMN_PAIRS)
    assert collect_rows(peer_fill.apply(df)) == [("R1", "One")] * 2
    assert "Join" in get_physical_plan(
        peer_fill.apply(df)
    ) and "Join" not in get_physical_plan(peer_fill.apply(df.dropna()))
