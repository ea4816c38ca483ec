"""DuckDB SQL equivalents of the final results of :mod:`travel_mart.streaming.reports`.

The streaming season report has the same final result as the batch ``SEASON_REPORT`` query.
"""

from travel_mart.plans.airports_sql import with_airport_details
from travel_mart.plans.records_sql import FEED_ENTRIES
from travel_mart.plans.trips_sql import HOME_MARKET_FILTER, latest

_ACTIVITY_AGGREGATES = """event_ts::DATE AS event_day, destination_country, count(*) AS status_events,
    count(*) FILTER (booking_status = 'CONFIRMED') AS confirmations,
    count(*) FILTER (booking_status = 'CANCELLED') AS cancellations"""

_TIMED_LEGS = with_airport_details("""(
    SELECT uci, flight_id, booking_status, event_ts, received_at, originAirport AS origin_airport,
        destinationAirport AS destination_airport, operatingAirline AS operating_airline
    FROM passenger_legs WHERE uci IS NOT NULL AND event_ts IS NOT NULL
)""")

DAILY_COUNTRY_COUNTS = f"""
SELECT {_ACTIVITY_AGGREGATES}
FROM (SELECT DISTINCT * FROM flight_bookings) JOIN flights USING (flight_id)
WHERE uci IS NOT NULL AND event_ts IS NOT NULL AND {HOME_MARKET_FILTER} GROUP BY ALL
"""

CLOSED_DAY_COUNTS = f"""
WITH {FEED_ENTRIES},
in_time AS (
    SELECT DISTINCT uci, flight_id, booking_status, event_ts, destination_country
    FROM {_TIMED_LEGS}
    WHERE {HOME_MARKET_FILTER} AND received_at < event_ts::DATE + INTERVAL 48 HOURS
)
SELECT {_ACTIVITY_AGGREGATES} FROM in_time
WHERE event_ts::DATE + INTERVAL 48 HOURS <= (SELECT max(received_at) FROM booking_events)
GROUP BY ALL
"""

TOP_COUNTRY_PER_DAY = f"""
WITH {FEED_ENTRIES},
counts AS (
    SELECT event_ts::DATE AS event_day, destination_country, count(*) AS number_of_passengers
    FROM {latest(_TIMED_LEGS)}
    WHERE booking_status = 'CONFIRMED' AND {HOME_MARKET_FILTER} AND destination_country IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM counts QUALIFY row_number() OVER (
    PARTITION BY event_day ORDER BY number_of_passengers DESC, destination_country) = 1
"""
