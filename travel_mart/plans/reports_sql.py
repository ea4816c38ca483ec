"""DuckDB SQL equivalents of the queries in :mod:`travel_mart.plans.reports`."""

from travel_mart.plans.airports_sql import ZONED_FLIGHTS
from travel_mart.plans.trips_sql import (
    DEMOGRAPHY_AGGREGATES,
    HOME_MARKET_FILTER,
    calendar_columns,
    confirmed,
    home_trips,
    latest,
    add_whole_hours,
)

_PLANNING_DAYS = "event_ts::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-09-30'"

SEASON_REPORT = f"""
SELECT destination_country, {calendar_columns(add_whole_hours())}, {DEMOGRAPHY_AGGREGATES}
FROM {home_trips()} GROUP BY ALL
"""

DEMOGRAPHY_REPORT = f"SELECT destination_country, {DEMOGRAPHY_AGGREGATES} FROM {home_trips()} GROUP BY ALL"

BOTH_REPORTS = f"""
SELECT 'country_weekday_season' AS report_name, * FROM ({SEASON_REPORT})
UNION ALL BY NAME SELECT 'country_demography' AS report_name, * FROM ({DEMOGRAPHY_REPORT})
"""

SEASON_REPORT_FOR_PERIOD = f"""
SELECT destination_country, {calendar_columns(add_whole_hours())}, {DEMOGRAPHY_AGGREGATES}
FROM {home_trips()}
WHERE event_ts BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-09-30' GROUP BY ALL
"""

CONFIRMED_TRIPS = f"""
SELECT uci, flight_id, event_ts, departure_ts, {add_whole_hours()} AS local_departure,
    destination_airport, destination_country, passenger_type, age
FROM {home_trips()}
"""

PASSENGERS_AS_OF_PERIOD_END = f"""
SELECT destination_country, count(*) AS number_of_passengers,
    count(*) FILTER (today.booking_status = 'CONFIRMED') AS still_confirmed
FROM {home_trips(f"(SELECT * FROM flight_bookings WHERE {_PLANNING_DAYS})")}
JOIN {latest()} today USING (uci, flight_id) GROUP BY ALL
"""

PLANNING_REPORT = f"""
WITH cleaned AS (
    SELECT * REPLACE (upper(trim(booking_status, ' ')) AS booking_status) FROM flight_bookings
),
counts AS (
    SELECT {calendar_columns("zone_time")}, destination_country, count(*) AS number_of_passengers
    FROM {confirmed("cleaned", ZONED_FLIGHTS)}
    WHERE {HOME_MARKET_FILTER} AND {_PLANNING_DAYS} AND zone_time IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY season, day_of_week, number_of_passengers DESC,
        destination_country NULLS LAST))::INTEGER AS row_position,
    season, day_of_week, destination_country, number_of_passengers
FROM counts
"""

PASSENGERS_BY_ARRIVAL = f"""
SELECT destination_country, {calendar_columns(add_whole_hours("arrival_ts", "destination_utc_offset"))},
    count(*) AS number_of_passengers
FROM {home_trips()} GROUP BY ALL
"""

PASSENGERS_BY_BOOKING_DAY = f"""
SELECT destination_country, {calendar_columns(add_whole_hours("event_ts"))},
    count(*) AS number_of_passengers
FROM {home_trips()} GROUP BY ALL
"""

ALL_MARKETS = f"""
SELECT (3 - bit_count(grouping(origin_country, operating_airline, destination_country)))::INTEGER
        AS detail_level,
    origin_country, operating_airline, destination_country, {DEMOGRAPHY_AGGREGATES},
    count(DISTINCT uci) AS travellers
FROM {confirmed()} JOIN passengers USING (uci)
GROUP BY ROLLUP (origin_country, operating_airline, destination_country) HAVING count(*) > 0
"""

TOP_COUNTRIES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, destination_country))::INTEGER AS country_rank,
    destination_country, count(*) AS number_of_passengers,
    count(*) / sum(count(*)) OVER () AS passenger_share
FROM {home_trips()} WHERE destination_country IS NOT NULL
GROUP BY destination_country QUALIFY country_rank <= 10
"""

TOP_COUNTRIES_PER_SEASON_WEEKDAY = f"""
SELECT season, day_of_week, destination_country, number_of_passengers,
    (rank() OVER (PARTITION BY season, day_of_week ORDER BY number_of_passengers DESC))::INTEGER
        AS country_rank
FROM ({SEASON_REPORT}) WHERE day_of_week IS NOT NULL AND destination_country IS NOT NULL
QUALIFY country_rank <= 3
"""

COUNTRY_AGE_PROFILE = f"""
SELECT *, travellers / sum(travellers) OVER (PARTITION BY destination_country) AS traveller_share
FROM (
    SELECT destination_country, CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_from,
        count(*) AS trips, count(DISTINCT uci) AS travellers
    FROM {home_trips()} GROUP BY ALL
)
"""
