"""DuckDB SQL equivalents of :mod:`travel_mart.plans.history`."""

from travel_mart.plans.records_sql import FEED_ENTRIES
from travel_mart.plans.trips_sql import latest

LATEST_STATUSES = f"""
SELECT *, booking_status IS NOT DISTINCT FROM 'CONFIRMED' AS is_confirmed FROM {latest()}
"""

_STATUS_CHANGES = """(
    SELECT *, lag(booking_status) OVER booking AS from_status, lag(event_ts) OVER booking AS from_ts
    FROM (
        SELECT uci, flight_id, event_ts, min(booking_status) AS booking_status FROM flight_bookings
        WHERE uci IS NOT NULL AND booking_status IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
    )
    WINDOW booking AS (PARTITION BY uci, flight_id ORDER BY event_ts)
)"""

STATUS_PERIODS = f"""
SELECT uci, flight_id, booking_status, event_ts AS valid_from,
    lead(event_ts) OVER (PARTITION BY uci, flight_id ORDER BY event_ts) AS valid_to
FROM {_STATUS_CHANGES} WHERE from_status IS DISTINCT FROM booking_status
"""

STATUS_TRANSITIONS = f"""
SELECT from_status, booking_status AS to_status, count(*) AS transitions,
    avg((epoch_us(event_ts) - epoch_us(from_ts)) / 3.6e9) AS mean_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
FROM {_STATUS_CHANGES} WHERE from_status IS NOT NULL GROUP BY from_status, booking_status
"""

PASSENGER_VERSIONS = f"""
WITH {FEED_ENTRIES},
instants AS (
    SELECT *, to_json([age::VARCHAR, passengerType, category]) AS details FROM passenger_entries
    WHERE uci IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uci, event_ts ORDER BY age DESC NULLS LAST,
        category DESC NULLS LAST, crid DESC NULLS LAST, passengerType DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM instants
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY uci ORDER BY event_ts)
)
SELECT uci, (row_number() OVER passenger)::INTEGER AS version_number, age,
    passengerType AS passenger_type, category, event_ts AS valid_from,
    lead(event_ts) OVER passenger AS valid_to
FROM changes WINDOW passenger AS (PARTITION BY uci ORDER BY event_ts)
"""
