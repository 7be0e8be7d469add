"""Tests for sketch-based approximate reports against exact values computed by brute force."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations

from tapmart.analytics.reach import (
    corridor_shared_cards_approx,
    rolling_unique_cards_approx,
)
from tapmart.analytics.ride_times import ride_time_quantiles_approx
from tests.support import distinct_rows, ride_seconds, collect_rows


def assert_close(errors_and_counts):
    """Assert that every error is within max(15% of the exact count, 3) and at least 99% are within max(5%, 2)."""
    assert all(abs(error) <= max(0.15 * count, 3) for error, count in errors_and_counts)
    within_tolerance = [
        abs(error) <= max(0.05 * count, 2) for error, count in errors_and_counts
    ]
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance) > 0


def test_rolling_distinct_cards(spark, data_dir):
    cards = defaultdict(set)
    for corridor, timestamp, card in distinct_rows(
        data_dir, "corridorID", "tapInTime", "payCardID"
    ):
        cards[corridor, timestamp.date()].add(card)
    rows = collect_rows(rolling_unique_cards_approx(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(cards)
    errors = []
    for corridor, day, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 28), strict=True):
            exact_count = len(
                set().union(
                    *[
                        cards[corridor, day - timedelta(offset)]
                        for offset in range(window_days)
                    ]
                )
            )
            errors.append((estimate - exact_count, exact_count))
            assert estimate >= 1
    assert_close(errors)


def test_cards_shared_between_corridors(spark, data_dir):
    cards = defaultdict(set)
    for corridor, card in distinct_rows(data_dir, "corridorID", "payCardID"):
        cards[corridor].add(card)
    rows = collect_rows(corridor_shared_cards_approx(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(cards), 2))
    errors = []
    for left, right, approx_union, approx_intersection in rows:
        exact_union = len(cards[left] | cards[right])
        exact_intersection = len(cards[left] & cards[right])
        errors.append(
            (
                max(
                    abs(approx_union - exact_union),
                    abs(approx_intersection - exact_intersection),
                ),
                exact_union,
            )
        )
        assert 0 <= approx_intersection <= approx_union
    assert_close(errors)


def test_ride_time_quantiles_per_stop_pair(spark, data_dir):
    durations_by_pair = ride_seconds(data_dir)
    rows = collect_rows(ride_time_quantiles_approx(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*pair, len(durations)) for pair, durations in durations_by_pair.items()
    )
    for origin, destination, ride_count, p50, p95 in rows:
        durations = durations_by_pair[origin, destination]
        assert p50 <= p95
        for percentile, estimate in ((50, p50), (95, p95)):
            assert estimate in durations
            assert (
                100 * sum(duration < estimate for duration in durations)
                <= (percentile + 1) * ride_count
            )
            assert (
                100 * sum(duration <= estimate for duration in durations)
                >= (percentile - 1) * ride_count
            )
