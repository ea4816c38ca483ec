"""DuckDB reference queries for :mod:`travel_mart.plans.demand`."""

from travel_mart.plans.airports_sql import build_airport_lookup
from travel_mart.plans.records_sql import FEED_ENTRIES
from travel_mart.plans.trips_sql import HOME_MARKET_FILTER, confirmed, latest

FLIGHT_LOADS = f"""
SELECT flight_id, origin_airport, destination_airport, departure_ts,
    count(uci) FILTER (booking_status = 'CONFIRMED') AS confirmed,
    count(uci) FILTER (booking_status = 'CANCELLED') AS cancelled,
    count(uci) FILTER (booking_status IN ('WAITINGLIST', 'ONREQUEST')) AS waiting,
    count(uci) FILTER (coalesce(booking_status, '')
        NOT IN ('CONFIRMED', 'CANCELLED', 'WAITINGLIST', 'ONREQUEST')) AS other_status
FROM flights LEFT JOIN {latest()} USING (flight_id) GROUP BY ALL
"""

ROUTE_MONTHLY_DEMAND = f"""
WITH route_months AS (
    SELECT origin_airport, destination_airport,
        date_trunc('month', departure_ts)::DATE AS departure_month,
        count(DISTINCT flight_id) AS flight_count,
        count(*) FILTER (booking_status = 'CONFIRMED') AS number_of_passengers
    FROM flights LEFT JOIN {latest()} USING (flight_id)
    WHERE operating_airline = 'KL' AND origin_airport IS NOT NULL
        AND destination_airport IS NOT NULL AND departure_ts IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, earlier.number_of_passengers AS passengers_year_before,
    later.number_of_passengers / nullif(earlier.number_of_passengers, 0) - 1 AS growth
FROM route_months later LEFT JOIN route_months earlier
    ON earlier.origin_airport = later.origin_airport
    AND earlier.destination_airport = later.destination_airport
    AND earlier.departure_month + INTERVAL 1 YEAR = later.departure_month
"""

CANCELLATION_RATES = f"""
WITH ever AS (
    SELECT uci, flight_id, bool_or(booking_status = 'CONFIRMED') AS was_confirmed,
        bool_or(booking_status = 'WAITINGLIST') AS was_waitlisted
    FROM flight_bookings GROUP BY ALL
)
SELECT destination_country, count(*) AS bookings, count(*) FILTER (was_confirmed) AS ever_confirmed,
    count(*) FILTER (was_confirmed AND booking_status = 'CANCELLED') AS then_cancelled,
    count(*) FILTER (was_waitlisted) AS ever_waitlisted,
    count(*) FILTER (was_waitlisted AND booking_status = 'CONFIRMED') AS then_confirmed,
    then_cancelled / nullif(ever_confirmed, 0) AS cancellation_rate
FROM {latest()} JOIN ever USING (uci, flight_id) JOIN flights USING (flight_id)
WHERE {HOME_MARKET_FILTER} GROUP BY destination_country
"""

BOOKING_CURVE = f"""
WITH cut_offs AS (
    SELECT *, unnest([180, 90, 60, 30, 14, 7, 1, 0]) AS days_before
    FROM flights WHERE {HOME_MARKET_FILTER} AND departure_ts IS NOT NULL
),
standing AS (
    SELECT destination_country, days_before, booking_status
    FROM cut_offs LEFT JOIN flight_bookings history ON history.flight_id = cut_offs.flight_id
        AND uci IS NOT NULL AND event_ts <= departure_ts - to_days(days_before)
    QUALIFY row_number() OVER (PARTITION BY uci, cut_offs.flight_id, days_before
        ORDER BY event_ts DESC, booking_status NULLS LAST) = 1
)
SELECT destination_country, days_before,
    count(*) FILTER (booking_status = 'CONFIRMED') AS number_of_passengers
FROM standing GROUP BY ALL
"""

PASSENGER_KILOMETRES = f"""
WITH measured AS (
    SELECT operating_airline, departure_ts, 2 * 6371 * asin(sqrt(
        pow(sin(radians(d.latitude - o.latitude) / 2), 2) + cos(radians(o.latitude))
        * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2))) AS km
    FROM {confirmed()}
    LEFT JOIN {build_airport_lookup()} o ON o.iata = origin_airport
    LEFT JOIN {build_airport_lookup()} d ON d.iata = destination_airport
)
SELECT operating_airline, date_trunc('month', departure_ts)::DATE AS departure_month,
    count(*) AS number_of_passengers, count(*) - count(km) AS without_distance,
    coalesce(sum(km), 0) AS passenger_km
FROM measured GROUP BY ALL
"""

CODESHARE_PASSENGERS = f"""
WITH {FEED_ENTRIES},
sold AS (
    SELECT * FROM passenger_legs WHERE uci IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uci, flight_id ORDER BY event_ts DESC NULLS LAST,
        booking_status NULLS LAST, marketingAirline NULLS LAST) = 1
)
SELECT operatingAirline AS operating_airline, marketingAirline AS marketing_airline,
    count(*) AS number_of_passengers,
    count(*) / sum(count(*)) OVER (PARTITION BY operatingAirline) AS operator_share
FROM sold
WHERE booking_status = 'CONFIRMED' AND operatingAirline IS NOT NULL AND marketingAirline IS NOT NULL
GROUP BY operatingAirline, marketingAirline
"""


def _on_the_books(year: int) -> str:
    bookings_as_of = (
        f"(SELECT * FROM flight_bookings WHERE event_ts < TIMESTAMP '{year}-10-01')"
    )
    return f"""
    SELECT destination_country, {year} AS stood_in,
        (date_trunc('month', departure_ts) + to_years({2024 - year}))::DATE AS departure_month
    FROM {confirmed(bookings_as_of)}
    WHERE {HOME_MARKET_FILTER} AND departure_ts >= '{year}-10-01' AND departure_ts < '{year + 1}-10-01'"""


BOOKING_PACE = f"""
SELECT destination_country, departure_month,
    count(*) FILTER (stood_in = 2024) AS number_of_passengers,
    count(*) FILTER (stood_in = 2023) AS passengers_year_before,
    number_of_passengers / nullif(passengers_year_before, 0) - 1 AS growth
FROM ({_on_the_books(2024)} UNION ALL {_on_the_books(2023)})
GROUP BY destination_country, departure_month
"""
