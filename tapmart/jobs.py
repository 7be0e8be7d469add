"""Job registry. Each job takes a SparkSession and the source data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tapmart.analytics import (
    capacity,
    dashboards,
    demand,
    fare_caps,
    journeys,
    monthly,
    reach,
    release,
    revenue,
    ride_times,
    riders,
)
from tapmart.learning import destinations, durations, forecast, lapse, misuse, segments
from tapmart.network import flows, identity, routing, zones
from tapmart.plans import gold, history, incremental, publishing, runs, silver
from tapmart.quality import (
    audits,
    fares,
    freshness,
    landing,
    profile,
    source_checks,
    stops,
    suites,
)
from tapmart.streaming import layers, monitor, ridership, trips

_JOBS = (
    silver.silver_by_card,
    silver.silver_by_transaction,
    silver.peer_fill_strict,
    gold.dim_cards,
    gold.dim_station,
    gold.dim_date,
    gold.fct_transaction,
    gold.dim_corridor,
    gold.dim_station_geographic,
    gold.fct_trip,
    gold.trips_with_stations,
    runs.warehouse_build,
    publishing.warehouse_catalog_publish,
    incremental.fact_merge_upsert,
    incremental.dim_cards_merge,
    incremental.dim_station_merge,
    incremental.daily_revenue_restatement,
    history.card_history,
    history.corridor_name_history,
    history.bank_settlement_daily,
    suites.silver_check_suite,
    suites.gold_check_suite,
    suites.trip_star_check_suite,
    source_checks.check_unique_transactions,
    source_checks.check_not_null_bronze,
    source_checks.check_accepted_gender,
    source_checks.check_stop_relationships,
    source_checks.check_card_relationships,
    source_checks.check_custom_order_rule,
    profile.bronze_profile,
    profile.bronze_profile_approx,
    profile.feed_profile_drift,
    landing.csv_reject_report,
    landing.csv_infer_types,
    landing.silver_cast_from_text,
    audits.layer_reconciliation,
    audits.peer_fill_audit,
    audits.id_name_conflicts,
    fares.double_charge_refunds,
    fares.fare_audit,
    freshness.feed_delivery_lag,
    stops.route_sequence_check,
    stops.route_plan_amendments,
    stops.reader_position_faults,
    stops.nearest_stop_repair,
    dashboards.daily_revenue_april,
    dashboards.income_weekend_weekday,
    dashboards.busiest_corridors,
    dashboards.busiest_stops,
    dashboards.card_star_dashboards,
    revenue.revenue_trend,
    revenue.revenue_cube,
    monthly.monthly_report_from_gold,
    fare_caps.fare_cap_simulation,
    release.ridership_public_release,
    demand.corridor_peak_hours,
    demand.top_stops_per_corridor,
    demand.ridership_anomalies,
    demand.missing_tap_out_rates,
    capacity.corridor_segment_load,
    capacity.passengers_on_board_peak,
    capacity.stop_crowding_peaks,
    ride_times.ride_time_percentiles,
    ride_times.ride_time_quantiles_approx,
    ride_times.corridor_speed_by_hour,
    riders.women_share_by_corridor_hour,
    riders.ridership_by_age_band,
    riders.card_activity_summary,
    riders.card_cohort_retention,
    journeys.linked_journeys,
    journeys.corridor_transfers,
    journeys.overlapping_card_trips,
    journeys.tap_out_chaining,
    reach.rolling_unique_cards_approx,
    reach.corridor_shared_cards_approx,
    flows.origin_destination_matrix,
    flows.journey_demand,
    flows.origin_destination_balancing,
    flows.stop_flow_rank,
    flows.station_corridor_bridge,
    identity.station_identity_groups,
    identity.station_master_matching,
    identity.station_crosswalk,
    routing.fewest_buses_from_hub,
    routing.fastest_times_from_hub,
    zones.stop_travel_zones,
    destinations.tap_out_stop_prediction,
    durations.ride_time_prediction,
    forecast.corridor_ridership_forecast,
    lapse.card_lapse_prediction,
    misuse.card_misuse_scores,
    segments.rider_segments,
    layers.stream_silver_cleaning,
    monitor.stream_quality_monitor,
    ridership.stream_stop_crowding,
    ridership.stream_card_sessions,
    trips.stream_trip_upsert,
    trips.stream_unclosed_trips,
    trips.stream_daily_revenue,
)
JOBS: Mapping[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
