"""Tests that evaluate models against simple baselines on holdout trips and check for target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapmart.analytics.demand import count_daily_boardings
from tapmart.learning.destinations import predict_destinations, tap_out_stop_prediction
from tapmart.learning.durations import predict_durations, ride_time_prediction
from tapmart.learning.forecast import corridor_ridership_forecast, forecast_boardings
from tapmart.learning.lapse import card_lapse_prediction, score_lapses
from tapmart.learning.misuse import card_misuse_scores
from tapmart.learning.segments import rider_segments
from tapmart.plans.silver import load_records, load_trips
from tapmart.sources.scratch import materialize
from tapmart.specs import spec_sql
from tests.support import at, distinct_rows, make_df, collect_rows, connect_duckdb, trip

SPLIT = datetime(2025, 5, 18)
LAPSE_SPLIT = date(2025, 5, 4)
HOLDOUT_CONDITION = "tap_in_timestamp >= TIMESTAMP_NTZ '2025-05-18 00:00:00'"


def load_timed_trips(data_dir, columns):
    return (
        connect_duckdb(data_dir)
        .sql(spec_sql("trips"))
        .filter("tapInTime IS NOT NULL")
        .project(columns)
        .fetchall()
    )


def area_under_roc(scores, labels):
    scores = np.array(scores, float)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_forecast_beats_same_weekday_mean_baseline(spark, sample):
    boardings = Counter(
        (c, time.date())
        for _, c, time in distinct_rows(sample, "transID", "corridorID", "tapInTime")
    )
    start = SPLIT.date()
    corridors = sorted({corridor for corridor, day in boardings if day < start})
    keys = [
        (corridor, start + timedelta(day_offset))
        for corridor in corridors
        for day_offset in range(14)
    ]
    rows = collect_rows(corridor_ridership_forecast(spark, sample))
    assert [row[:3] for row in rows] == [(*key, boardings[key]) for key in keys]

    def predict_baseline(corridor, day):
        anchor_date = start + timedelta((day - start).days % 7)
        return fmean(
            boardings[corridor, anchor_date - timedelta(weeks=lag)]
            for lag in range(1, 5)
        )

    assert sum(abs(row[3] - row[2]) for row in rows) < sum(
        abs(predict_baseline(*key) - boardings[key]) for key in keys
    )


def test_stop_prediction_beats_most_frequent_destination_baseline(spark, sample):
    trips = load_timed_trips(
        sample,
        "transID, tapInTime, nullif(tapOutStops, '-1'), corridorID, direction, tapInStops",
    )
    destination_counts = defaultdict(Counter)
    for _, time, stop, *origin in trips:
        if time < SPLIT and None not in (stop, *origin):
            destination_counts[tuple(origin)][stop] += 1
    baseline = {
        origin: max(sorted(counts), key=counts.get)
        for origin, counts in destination_counts.items()
    }
    holdout = {
        trip_id: (stop, baseline.get(tuple(origin)))
        for trip_id, time, stop, *origin in trips
        if time >= SPLIT
    }

    rows = collect_rows(tap_out_stop_prediction(spark, sample))
    assert [row[:2] for row in rows] == sorted(
        (trip_id, stop) for trip_id, (stop, _) in holdout.items()
    )
    baseline_hits = sum(
        stop is not None and stop == predicted for stop, predicted in holdout.values()
    )
    assert sum(actual == predicted for _, actual, predicted in rows) > baseline_hits


def test_ride_time_prediction_beats_corridor_seconds_per_stop_baseline(spark, sample):
    columns = "transID, tapInTime, corridorID, stopEndSeq - stopStartSeq, epoch(tapOutTime - tapInTime)"
    valid_trips = [
        row
        for row in load_timed_trips(sample, columns)
        if None not in row and row[3] > 0 and 0 < row[4] <= 10_800
    ]
    seconds_per_stop = defaultdict(list)
    for _, time, corridor, stops, seconds in valid_trips:
        if time < SPLIT:
            seconds_per_stop[corridor].append(seconds / stops)
            seconds_per_stop[None].append(seconds / stops)
    medians = {
        corridor: median(values) for corridor, values in seconds_per_stop.items()
    }
    holdout = [
        (trip_id, seconds, stops * medians.get(c, medians[None]))
        for trip_id, time, c, stops, seconds in valid_trips
        if time >= SPLIT
    ]

    rows = collect_rows(ride_time_prediction(spark, sample))
    assert [row[:2] for row in rows] == sorted(row[:2] for row in holdout)
    assert sum(abs(row[2] - row[1]) for row in rows) < sum(
        abs(row[2] - row[1]) for row in holdout
    )


def run_and_validate_lapse_scores(spark, data_dir):
    """Run the lapse job, check its cards, idle days and labels against a brute-force result, and return its rows."""
    ride_ages_by_card = defaultdict(set)
    for card, time in distinct_rows(data_dir, "payCardID", "tapInTime"):
        ride_ages_by_card[card].add((LAPSE_SPLIT - time.date()).days)
    lookback_window = set(range(1, 29))
    label_window = set(range(-27, 1))
    rows = collect_rows(card_lapse_prediction(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (card, min(ages & lookback_window), ages.isdisjoint(label_window))
        for card, ages in ride_ages_by_card.items()
        if ages & lookback_window
    )
    assert rows and all(0 <= row[3] <= 1 for row in rows)
    return rows


def test_lapse_scores_are_valid_on_edge_cases(spark, data_dirs):
    run_and_validate_lapse_scores(spark, data_dirs["odd"])


def compute_lapse_scores(spark, *histories):
    """Return the lapse score per active card. Each history lists one card's rides as days before the split."""
    midnight = datetime.combine(LAPSE_SPLIT, datetime.min.time())
    rides = [
        (card, midnight - timedelta(age))
        for card, ages in enumerate(histories)
        for age in ages
    ]
    scored_df = score_lapses(
        make_df(spark, "card_id long, tap_in_timestamp timestamp_ntz", rides),
        LAPSE_SPLIT,
    )
    return dict(collect_rows(scored_df, "card_id", "lapse_score"))


def test_lapse_model_handles_small_and_large_training_sets_and_uses_old_rides(spark):
    regular = range(3, 120, 2)
    newcomer = [3]
    returning = [3, 200]
    lapsed = [31]
    small_set_scores, large_set_scores = (
        compute_lapse_scores(spark, newcomer, returning, *[regular] * n, *[lapsed] * n)
        for n in (2, 15)
    )
    for scores in (small_set_scores, large_set_scores):
        assert scores[0] > scores[2] and scores[0] != scores[1]
    assert (
        compute_lapse_scores(
            spark, newcomer, returning, *[regular] * 2, *[lapsed] * 2, range(70, 100)
        )
        != small_set_scores
    )


def test_lapse_scores_fall_back_to_idle_time_without_both_classes(spark):
    assert compute_lapse_scores(spark, [1], [20]) == pytest.approx(
        {0: 1 / 29, 1: 20 / 29}, abs=1e-6
    )


def test_forecast_uses_long_history_and_is_robust_to_outlier_dates(spark):
    def compute_mean_forecast(*extra_days):
        days = [
            (corridor, age, 100) for corridor in "AB" for age in range(1, 15)
        ] + list(extra_days)
        rows = [
            (corridor, SPLIT.date() - timedelta(age), boardings)
            for corridor, age, boardings in days
        ]
        daily_df = make_df(
            spark, "corridor_id string, date_key date, boardings long", rows
        )
        return fmean(
            row[3]
            for row in collect_rows(forecast_boardings(daily_df, SPLIT.date()))
            if row[0] == "A"
        )

    assert compute_mean_forecast() == pytest.approx(100)
    assert compute_mean_forecast(("B", 9000, 1)) == pytest.approx(100, rel=0.001)
    assert compute_mean_forecast(
        *[("B", age, 200) for age in range(15, 90)]
    ) < compute_mean_forecast(*[("B", age, 200) for age in range(15, 60)])


def test_lapse_auc_is_at_least_idle_time_baseline_without_leakage(spark, sample):
    _, idle_days, lapsed, scores = zip(
        *run_and_validate_lapse_scores(spark, sample), strict=True
    )
    assert area_under_roc(scores, lapsed) >= area_under_roc(idle_days, lapsed)

    history_df = load_records(spark, sample).where(
        F.col("tap_in_timestamp").cast("date") < LAPSE_SPLIT
    )
    assert [
        row[3] for row in collect_rows(score_lapses(history_df, LAPSE_SPLIT))
    ] == pytest.approx(scores, abs=2e-6)


def test_predictions_on_edge_cases_are_valid_without_target_leakage(spark, data_dirs):
    trips_df = materialize(load_trips(spark, data_dirs["odd"]))
    start = SPLIT.date()
    has_valid_duration = "tap_out_timestamp - tap_in_timestamp BETWEEN INTERVAL '0.000001' SECOND AND INTERVAL '3' HOUR"
    altered_tap_out = "tap_in_timestamp + INTERVAL '1' MINUTE"
    altered_targets = {
        "tap_out_id": F.expr(f"if({HOLDOUT_CONDITION}, 'elsewhere', tap_out_id)"),
        "tap_out_timestamp": F.expr(
            f"if({HOLDOUT_CONDITION} AND {has_valid_duration}, {altered_tap_out}, tap_out_timestamp)"
        ),
    }
    for predict, column in (
        (predict_destinations, "predicted_stop_id"),
        (predict_durations, "predicted_seconds"),
    ):
        predictions = collect_rows(predict(trips_df, start), "transaction_id", column)
        assert predictions and not {value for _, value in predictions} & {None, "-1", 0}
        assert (
            collect_rows(
                predict(trips_df.withColumns(altered_targets), start),
                "transaction_id",
                column,
            )
            == predictions
        )


def test_forecast_on_edge_cases_is_valid_without_target_leakage(spark, data_dirs):
    daily_df = materialize(count_daily_boardings(load_records(spark, data_dirs["odd"])))
    start = SPLIT.date()
    forecast = collect_rows(forecast_boardings(daily_df, start).drop("actual"))
    assert forecast and all(0 <= row[2] < float("inf") for row in forecast)
    assert (
        collect_rows(
            forecast_boardings(daily_df.where(F.col("date_key") < start), start).drop(
                "actual"
            )
        )
        == forecast
    )


def test_predictions_are_null_without_training_data(spark, sources):
    times = {
        "tap_in_timestamp": at("2025-05-20 08:00"),
        "tap_out_timestamp": at("2025-05-20 08:10"),
    }
    data_dir = sources(
        trips_raw=[trip("T1", tap_in_sequence=1, tap_out_sequence=2, **times)]
    )
    assert collect_rows(tap_out_stop_prediction(spark, data_dir)) == [
        ("T1", "S2", None)
    ]
    assert collect_rows(ride_time_prediction(spark, data_dir)) == [("T1", 600.0, None)]


def test_segments_converge_with_inertia_no_worse_than_ride_count_quintiles(
    spark, data_dir
):
    time_flags = defaultdict(list)
    for card, time in distinct_rows(data_dir, "payCardID", "tapInTime"):
        time_flags[card].append(
            (5 <= time.hour < 9, 16 <= time.hour < 20, time.weekday() >= 5)
        )
    rows = sorted(
        collect_rows(rider_segments(spark, data_dir)), key=lambda row: (row[1], row[0])
    )
    expected_features = {
        card: (len(rides), *np.mean(rides, axis=0))
        for card, rides in time_flags.items()
    }
    assert {row[0]: row[1:5] for row in rows} == expected_features

    points, segments = np.array(
        [(np.log(row[1]), *row[2:5]) for row in rows]
    ), np.array([row[5] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.98
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert ((points - centroids[segments]) ** 2).sum() <= baseline_inertia


def test_cards_with_identical_features_share_a_segment(spark, sources):
    rows = [
        trip("T1"),
        trip("T2", card_id=2),
        trip("T3", card_id=3, tap_in_timestamp=at("17:00")),
    ]
    segment_by_card = dict(
        collect_rows(
            rider_segments(spark, sources(trips_raw=rows)), "card_id", "segment_no"
        )
    )
    assert segment_by_card[1] == segment_by_card[2] != segment_by_card[3]


def test_misuse_scores_flag_injected_anomalies_and_report_main_signal(spark, sources):
    misuse_patterns = {
        "impossible_moves": lambda n: {"tap_in_latitude": -12.0 - 5 * (n % 2)},
        "overlapping_trips": lambda n: {"tap_out_timestamp": at("23:00")},
        "missing_tap_outs": lambda n: {"tap_out_timestamp": None, "tap_out_id": None},
        "odd_fares": lambda n: {"payment_amount": 17.0},
        "foreign_bank_trips": lambda n: {"card_bank_name": "south"},
    }
    rows = [
        trip(None),
        trip("no card", card_id=None),
        trip("no time", tap_in_timestamp=None),
    ]
    for card, make_overrides in enumerate(
        [*misuse_patterns.values(), *[lambda n: {}] * 25]
    ):
        for n in range(10):
            defaults = {
                "card_bank_name": "north",
                "tap_in_latitude": -12.0,
                "tap_in_longitude": 78.0,
            }
            times = {
                "tap_in_timestamp": at(f"1{n}:00"),
                "tap_out_timestamp": at(f"1{n}:20"),
            }
            rows.append(
                trip(
                    f"T{card}-{n}", card_id=card, **defaults | times | make_overrides(n)
                )
            )
    register_defaults = {"card_bank_name": "north", "updated_at": at("00:00")}
    register = [
        {"record_id": card, "card_id": card, **register_defaults} for card in range(29)
    ]

    scored_df = card_misuse_scores(
        spark, sources(trips_raw=rows, card_register=register)
    )
    scores = collect_rows(scored_df, "card_id", "main_sign", "misuse_score")
    assert [row[1] for row in scores] == [
        *misuse_patterns,
        *[None] * 24,
        "unregistered",
    ]
    assert all(
        (0.2 < score < 1) if signal else score == 0 for _, signal, score in scores
    )
