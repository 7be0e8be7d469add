"""Tests for audits and reports on small sets of synthetic trips, with hand-computed expected results."""

from datetime import date, timedelta

from tapmart.analytics.dashboards import card_star_dashboards
from tapmart.analytics.fare_caps import apply_fare_caps
from tapmart.analytics.release import ridership_public_release
from tapmart.learning.misuse import card_misuse_scores
from tapmart.network.flows import journey_demand
from tapmart.network.identity import station_master_matching
from tapmart.plans.history import corridor_name_history
from tapmart.plans.incremental import dim_station_merge
from tapmart.plans.silver import load_silver
from tapmart.quality.fares import double_charge_refunds, fare_audit
from tapmart.quality.freshness import feed_delivery_lag
from tapmart.quality.stops import reader_position_faults, route_plan_amendments
from tests.support import at, collect_rows, trip

HOUSE_CARD = 99


def make_ride(name, start, end, **overrides):
    return trip(
        name, tap_in_timestamp=at(start), tap_out_timestamp=end and at(end), **overrides
    )


def make_house_card_rides():
    """Build 30 ten-minute trips from S1 to S2 on the shared house card, starting 20 seconds apart."""
    starts = [at("12:00") + timedelta(seconds=20 * n) for n in range(30)]
    timestamps = [
        {"tap_in_timestamp": start, "tap_out_timestamp": start + timedelta(minutes=10)}
        for start in starts
    ]
    return [
        trip(f"H{n}", card_id=HOUSE_CARD, **overrides)
        for n, overrides in enumerate(timestamps)
    ]


def test_interchange_trips_are_attributed_to_their_own_corridor(spark, sources):
    trips = [
        trip(f"T{n}", card_id=n, corridor_id=corridor)
        for n, corridor in enumerate(["1", "1", "1", "3F", "T6"])
    ]
    corridors_df = card_star_dashboards(spark, sources(trips_raw=trips)).where(
        "dashboard = 'busiest_corridors'"
    )
    assert collect_rows(corridors_df, "item", "amount") == [
        ("1", 3),
        ("3F", 1),
        ("T6", 1),
    ]


def test_merges_legs_into_one_journey_except_on_shared_cards(spark, sources):
    legs = [
        make_ride("T1", "08:00", "08:20"),
        make_ride("T2", "08:30", "09:00", tap_in_id="S2", tap_out_id="S3"),
    ]
    demand_df = journey_demand(spark, sources(trips_raw=legs + make_house_card_rides()))
    assert collect_rows(demand_df) == [
        ("S1", "S2", 30, 0, 600.0, False),
        ("S1", "S3", 1, 1, 3600.0, False),
    ]


def test_shared_card_is_flagged_but_not_penalized_for_overlapping_trips(spark, sources):
    overlapping_trips = [make_ride(f"T{n}", f"08:0{n}", "09:00") for n in range(9)]
    normal_trips = [trip(f"U{card}", card_id=card) for card in range(2, 20)]
    register = [
        {"record_id": card, "card_id": card, "updated_at": at("00:00")}
        for card in range(100)
    ]
    scores_df = card_misuse_scores(
        spark,
        sources(
            trips_raw=overlapping_trips + normal_trips + make_house_card_rides(),
            card_register=register,
        ),
    )
    flagged_df = scores_df.where("is_shared OR misuse_score > 0")
    assert collect_rows(flagged_df, "card_id", "is_shared", "main_sign") == [
        (1, False, "overlapping_trips"),
        (99, True, None),
    ]


def test_refunds_double_taps_but_not_separate_boardings(spark, sources):
    trips = [
        *[make_ride(f"A{n}", f"08:0{n}", "08:30") for n in range(3)],
        *[
            make_ride(
                f"B{n}", f"08:00:{n}0", None, card_id=2, tap_in_id=None, tap_out_id=None
            )
            for n in range(2)
        ],
        *[
            make_ride(
                f"C{n}", f"08:00:{n}0", "08:30", card_id=3, payment_amount=-4001.0
            )
            for n in range(2)
        ],
        *[
            make_ride(f"D{start}", start, "08:30", card_id=4)
            for start in ("08:00", "08:25")
        ],
        *[
            make_ride(f"E{stop}", "08:00", "08:30", card_id=5, tap_in_id=stop)
            for stop in ("S1", "S7")
        ],
        *[make_ride(f"F{n}", "15:00", None, card_id=HOUSE_CARD) for n in range(2)],
        make_ride("G", "12:00:05", "12:10", card_id=HOUSE_CARD),
    ]
    refunds_df = double_charge_refunds(
        spark, sources(trips_raw=trips + make_house_card_rides())
    )
    assert collect_rows(
        refunds_df, "kept_transaction_id", "is_shared", "charges", "refund"
    ) == [
        ("A0", False, 3, 8000),
        ("B0", False, 2, 4000),
        ("C0", False, 2, 0),
        ("H0", True, 2, 4000),
    ]


def test_outlier_timestamps_do_not_create_corridor_name_versions(
    spark, sources, warehouse
):
    valid_days = {
        "2025-03-03": ("Old", 40),
        "2025-03-10": ("Old", 40),
        "2025-03-17": ("New", 40),
    }
    outlier_days = {
        "2000-01-01": ("New", 2),
        "2024-03-04": ("Old", 1),
        "2026-03-02": ("Old", 1),
    }
    trips = [
        make_ride("T", day, None, corridor_name=name)
        for day, (name, n) in (valid_days | outlier_days).items()
        for _ in range(n)
    ]
    trips += [
        make_ride("T", day, None, corridor_id="Q", corridor_name="Quiet")
        for day in ("2000-01-01", "2025-03-10")
    ]
    assert collect_rows(
        corridor_name_history(spark, sources(trips_raw=trips), warehouse)
    ) == [
        ("1", 1, "Old", date(2025, 3, 3), date(2025, 3, 17), False),
        ("1", 2, "New", date(2025, 3, 17), None, True),
        ("Q", 1, "Quiet", date(2025, 3, 10), None, True),
    ]
    unsupported_weeks_df = warehouse.table("corridor_unsupported_weeks").read()
    assert collect_rows(unsupported_weeks_df, "corridor_id", "taps") == [
        ("1", 1),
        ("1", 1),
        ("1", 2),
        ("Q", 1),
    ]


def test_station_master_takes_name_and_position_from_register_entry_nearest_the_taps(
    spark, sources
):
    candidates = [("Mill Gate", 12.00003), ("Old Mill", 12.00043)]
    register = [
        {"stop_id": "S1", "stop_name": name, "stop_lat": lat, "stop_lon": 78.0}
        for name, lat in candidates
    ]
    base_tap = {
        "card_id": 1,
        "tap_in_id": "S1",
        "tap_in_name": "Old Mill",
        "tap_in_longitude": 78.0,
    }
    taps = [
        base_tap | {"tap_in_latitude": latitude}
        for latitude in (12.0, 12.00001, 12.0001, 40.0)
    ]
    master_df = station_master_matching(
        spark, sources(trips_raw=taps, stop_register=register)
    )
    assert collect_rows(master_df, "stop_name", "stop_latitude") == candidates[:1]


def test_corrections_do_not_count_as_late_arrivals(spark, sources):
    feed = [
        trip("new", received_at=at("08:10")),
        trip("new", received_at=at("08:40")),
        trip("slow", received_at=at("10:00")),
        trip("slow", received_at=at("11:00"), tap_in_timestamp=at("07:59")),
        trip("exported", received_at=at("2025-06-01 09:00")),
    ]
    lags_df = feed_delivery_lag(
        spark, sources(trips_raw=[trip("exported"), trip(None)], trip_feed=feed)
    )
    assert collect_rows(lags_df) == [
        (date(2025, 4, 7), 2, 1, 1, 2, at("10:00"), 2, at("2025-06-01 09:00"))
    ]


def test_fare_audit_counts_fares_by_category(spark, sources):
    fares = [None, float("nan"), 3e9, -1.0, -0.5, 2500.5, 0.0, 4000.0, 4000.0, 2500.0]
    trips = [trip("T", payment_amount=fare) for fare in fares] + [
        trip("T", corridor_id=None, payment_amount=-1.0)
    ]
    assert collect_rows(fare_audit(spark, sources(trips_raw=trips))) == [
        ("-1", 1, 0, 0, 1, 0, 0, 0, None),
        ("1", 10, 1, 2, 2, 1, 1, 3, 4000),
    ]


def test_reader_positions_are_classified_by_fault_type(spark, sources):
    positions = [
        (None, 78.0),
        (0.0, 0.0),
        (12.0, 78.0),
        (12.0008, 78.0),
        (12.001, 78.0),
        (78.0, 12.0),
        (500.0, 1.0),
    ]
    taps = [
        trip("T", tap_in_latitude=latitude, tap_in_longitude=longitude)
        for latitude, longitude in positions
    ]
    register = [{"stop_id": "S1", "stop_lat": 12.0, "stop_lon": 78.0}] * 2 + [
        {"stop_id": "S2"}
    ]
    faults_df = reader_position_faults(
        spark, sources(trips_raw=taps, stop_register=register)
    )
    assert collect_rows(faults_df) == [("S1", 7, 2, 2, 1, 2)]


def test_route_plan_is_amended_only_when_enough_taps_agree(spark, sources):
    stops_by_seq = {1: "AAAA", 2: "XXXB", 3: "YYY", 4: "ZZ", 5: "PPPQQQ"}
    taps = [
        trip("T", direction=0, tap_in_sequence=seq, tap_in_id=stop)
        for seq in stops_by_seq
        for stop in stops_by_seq[seq]
    ]
    plan = [
        {"corridor_id": "1", "direction": 0, "stop_seq": n, "stop_id": stop}
        for n, stop in ((1, "A"), (2, "B"))
    ]
    amendments_df = route_plan_amendments(
        spark, sources(trips_raw=taps, route_stops=plan)
    )
    assert collect_rows(amendments_df) == [
        ("1", 0, 2, "X", 3, 0.75, "B", "replace"),
        ("1", 0, 3, "Y", 3, 1.0, None, "add"),
    ]


def test_station_upsert_marks_rows_as_inserted_updated_or_unchanged(spark, sources):
    exported = [trip("T1", tap_in_name="Mill", tap_out_name="Quay")]
    feed = [
        trip("T2", tap_in_latitude=12.0, tap_out_name="Dock"),
        trip("T3", tap_in_id="S3", tap_out_id=None),
    ]
    assert collect_rows(
        dim_station_merge(spark, sources(trips_raw=exported, trip_feed=feed))
    ) == [
        ("-1", "Unknown/Glitch Station", None, None, "inserted"),
        ("S1", "Mill", 12.0, None, "updated"),
        ("S2", "Quay", None, None, "unchanged"),
        ("S3", None, None, None, "inserted"),
    ]


def test_charges_respect_daily_and_weekly_fare_caps(spark, sources):
    fares = {
        "03-31 08": 6,
        "03-31 09": -5,
        "03-31 10": 6,
        "04-01 08": 12,
        "04-06 08": 6,
        "04-06 09": 1,
        "04-07 08": 9,
    }
    trips = [
        make_ride(time, f"2025-{time}:00", None, payment_amount=float(fare))
        for time, fare in fares.items()
    ]
    silver_df = load_silver(
        spark, sources(trips_raw=trips + make_house_card_rides()), "transaction"
    )
    charges = [
        charge
        for _, charge in collect_rows(
            apply_fare_caps(silver_df, 10, 25), "transaction_id", "charge"
        )
    ]
    assert charges == [6, 0, 4, 10, 5, 0, 9, *[4000] * 30]


def test_public_release_generalizes_or_suppresses_small_groups(
    spark, sources, warehouse
):
    common_trips = [trip(f"A{card}", card_id=card) for card in range(5)]
    unique_stop_trips = [
        trip(f"B{card}", card_id=card, tap_out_id=f"X{card}") for card in range(5)
    ]
    single_rider_trips = [trip(f"C{n}", corridor_id="3F") for n in range(9)] + [
        trip("D", tap_in_timestamp=None)
    ]
    release_df = ridership_public_release(
        spark,
        sources(trips_raw=common_trips + unique_stop_trips + single_rider_trips),
        warehouse,
    )
    assert collect_rows(release_df) == [
        (1, date(2025, 4, 1), date(2025, 4, 7), 8, "1", "S1", "S2", 5, 5, 20_000),
        (4, date(2025, 4, 1), None, None, "1", None, None, 5, 5, 20_000),
    ]
    assert collect_rows(warehouse.table("ridership_release_account").read()) == [
        (20, 10, 10)
    ]
