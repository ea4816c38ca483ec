"""DuckDB SQL equivalent of :mod:`travel_mart.plans.incremental`, using two full recomputes."""

from travel_mart.plans.loads_sql import MERGED_BOOKINGS, MERGED_FLIGHTS
from travel_mart.plans.trips_sql import HOME_MARKET_FILTER, confirmed

PASSENGERS_BEFORE_AND_AFTER_BATCH = f"""
WITH all_bookings AS ({MERGED_BOOKINGS}), all_flights AS ({MERGED_FLIGHTS})
SELECT destination_country, count(*) FILTER (NOT refreshed) AS passengers_before,
    count(*) FILTER (refreshed) AS passengers_after
FROM (
    SELECT false AS refreshed, * FROM {confirmed()}
    UNION ALL SELECT true, * FROM {confirmed("all_bookings", "all_flights")}
)
WHERE {HOME_MARKET_FILTER} GROUP BY ALL
"""
