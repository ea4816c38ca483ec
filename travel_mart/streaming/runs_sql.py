"""DuckDB SQL equivalent of the final result of :mod:`travel_mart.streaming.runs`."""

from travel_mart.plans.airports_sql import with_airport_details
from travel_mart.plans.loads_sql import upsert_query
from travel_mart.plans.records_sql import FEED_ENTRIES
from travel_mart.plans.trips_sql import (
    DEMOGRAPHY_AGGREGATES,
    calendar_columns,
    home_trips,
    add_whole_hours,
)

SEASON_REPORT_AFTER_FEED = f"""
WITH {FEED_ENTRIES},
new_flights AS {with_airport_details("sent_flights")},
named AS (SELECT * FROM sent_passengers WHERE uci IS NOT NULL),
all_flights AS {upsert_query("flights", "new_flights", "flight_id")},
all_passengers AS {upsert_query("passengers", "named", "uci")},
all_bookings AS (SELECT * FROM flight_bookings UNION ALL SELECT * FROM sent_bookings)
SELECT destination_country, {calendar_columns(add_whole_hours())}, {DEMOGRAPHY_AGGREGATES}
FROM {home_trips("all_bookings", "all_flights", "all_passengers")} GROUP BY ALL
"""
