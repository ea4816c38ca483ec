"""Map each job with an exact result to its equivalent DuckDB reference query."""

from travel_mart.plans import (
    airports,
    airports_sql,
    demand,
    demand_sql,
    history,
    history_sql,
    housekeeping,
    housekeeping_sql,
    incremental,
    incremental_sql,
    journeys,
    journeys_sql,
    loads,
    loads_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    staging,
    staging_sql,
    summer_season,
)
from travel_mart.streaming import ingest, ingest_sql
from travel_mart.streaming import reports as live_reports
from travel_mart.streaming import reports_sql as live_reports_sql
from travel_mart.streaming import runs as live_runs
from travel_mart.streaming import runs_sql as live_runs_sql

REFERENCE_SQL = {
    staging.read_booking_records: staging_sql.RECORD_SUMMARIES,
    staging.quarantine_booking_lines: staging_sql.REJECTED_LINES,
    staging.extract_passengers: staging_sql.LATEST_FEED_PASSENGERS,
    staging.extract_flights: staging_sql.LATEST_FEED_FLIGHTS,
    staging.flatten_passenger_legs: staging_sql.FLAT_PASSENGER_LEGS,
    loads.load_flights: loads_sql.MERGED_FLIGHTS,
    loads.load_passengers: loads_sql.MERGED_PASSENGERS,
    loads.load_flight_bookings: loads_sql.MERGED_BOOKINGS,
    loads.load_passengers_new_field: loads_sql.PASSENGERS_WITH_LOYALTY_TIER,
    loads.partition_bookings_by_day: loads_sql.BOOKINGS_PER_DAY,
    loads.flight_merge_changes: loads_sql.FLIGHT_MERGE_CHANGES,
    loads.passenger_load_rollback: loads_sql.PASSENGERS_UNDONE_BY_ROLLBACK,
    airports.refresh_flight_airports: airports_sql.STALE_FLIGHT_AIRPORT_DETAILS,
    airports.flight_local_times: airports_sql.FLIGHT_LOCAL_TIMES,
    airports.airport_edition_changes: airports_sql.AIRPORT_EDITION_CHANGES,
    incremental.refresh_report_from_batch: incremental_sql.PASSENGERS_BEFORE_AND_AFTER_BATCH,
    quality.booking_schema_drift: quality_sql.RAW_FIELD_COUNTS,
    quality.validate_booking_events: quality_sql.INPUT_RULE_VIOLATIONS,
    quality.unmatched_airports: quality_sql.UNMATCHED_AIRPORTS,
    quality.orphan_bookings: quality_sql.ORPHAN_BOOKINGS,
    quality.report_reconciliation: quality_sql.BOOKINGS_BY_REPORT_OUTCOME,
    quality.flight_key_conflicts: quality_sql.FLIGHT_KEY_CONFLICTS,
    quality.ambiguous_latest_status: quality_sql.AMBIGUOUS_LATEST_STATUSES,
    history.latest_booking_status: history_sql.LATEST_STATUSES,
    history.booking_status_periods: history_sql.STATUS_PERIODS,
    history.status_transitions: history_sql.STATUS_TRANSITIONS,
    history.passenger_history: history_sql.PASSENGER_VERSIONS,
    housekeeping.profile_stored_tables: housekeeping_sql.COLUMN_PROFILES,
    summer_season.archive_earlier_flights: housekeeping_sql.HISTORY_AND_ARCHIVE,
    summer_season.erase_earlier_passengers: housekeeping_sql.LAPSED_PASSENGERS,
    reports.report_country_weekday_season: reports_sql.SEASON_REPORT,
    reports.report_country_demography: reports_sql.DEMOGRAPHY_REPORT,
    reports.confirmed_trips: reports_sql.CONFIRMED_TRIPS,
    summer_season.season_report: reports_sql.SEASON_REPORT_FOR_PERIOD,
    summer_season.passengers_at_the_close: reports_sql.PASSENGERS_AS_OF_PERIOD_END,
    summer_season.planning_report: reports_sql.PLANNING_REPORT,
    reports.report_by_arrival: reports_sql.PASSENGERS_BY_ARRIVAL,
    reports.report_by_booking_day: reports_sql.PASSENGERS_BY_BOOKING_DAY,
    reports.report_all_markets: reports_sql.ALL_MARKETS,
    reports.top_destination_countries: reports_sql.TOP_COUNTRIES,
    reports.top_countries_per_season_weekday: reports_sql.TOP_COUNTRIES_PER_SEASON_WEEKDAY,
    reports.country_age_profile: reports_sql.COUNTRY_AGE_PROFILE,
    demand.flight_loads: demand_sql.FLIGHT_LOADS,
    demand.route_monthly_demand: demand_sql.ROUTE_MONTHLY_DEMAND,
    demand.cancellation_rates: demand_sql.CANCELLATION_RATES,
    demand.booking_curve: demand_sql.BOOKING_CURVE,
    summer_season.pace_at_the_close: demand_sql.BOOKING_PACE,
    demand.passenger_kilometres: demand_sql.PASSENGER_KILOMETRES,
    demand.codeshare_passengers: demand_sql.CODESHARE_PASSENGERS,
    journeys.hub_connections: journeys_sql.HUB_CONNECTIONS,
    journeys.passenger_journeys: journeys_sql.PASSENGER_JOURNEYS,
    journeys.new_route_candidates: journeys_sql.NEW_ROUTE_CANDIDATES,
    journeys.length_of_stay: journeys_sql.LENGTH_OF_STAY,
    journeys.double_bookings: journeys_sql.OVERLAPPING_LEGS,
    ingest.stream_dedupe_bookings: ingest_sql.DISTINCT_FEED_BOOKINGS,
    ingest.stream_latest_status: ingest_sql.LATEST_FEED_STATUSES,
    ingest.stream_upsert_passengers: ingest_sql.PASSENGERS_UPDATED_BY_FEED,
    ingest.stream_late_events: ingest_sql.FEED_DELAYS,
    live_reports.stream_daily_country_counts: live_reports_sql.DAILY_COUNTRY_COUNTS,
    live_reports.stream_closed_day_counts: live_reports_sql.CLOSED_DAY_COUNTS,
    live_reports.stream_top_country: live_reports_sql.TOP_COUNTRY_PER_DAY,
    live_reports.stream_season_report: reports_sql.SEASON_REPORT,
    live_runs.stream_warehouse_run: live_runs_sql.SEASON_REPORT_AFTER_FEED,
}
