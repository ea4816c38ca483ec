"""DuckDB SQL equivalents of the final results of :mod:`travel_mart.streaming.ingest`."""

from travel_mart.plans.loads_sql import upsert_query
from travel_mart.plans.records_sql import FEED_ENTRIES, FEED_RECORDS
from travel_mart.plans.trips_sql import latest

DISTINCT_FEED_BOOKINGS = f"""
WITH {FEED_ENTRIES} SELECT * FROM sent_bookings WHERE event_ts IS NOT NULL
"""

LATEST_FEED_STATUSES = f"WITH {FEED_ENTRIES} SELECT * FROM {latest('sent_bookings')}"

PASSENGERS_UPDATED_BY_FEED = f"""
WITH {FEED_ENTRIES}, named AS (SELECT * FROM sent_passengers WHERE uci IS NOT NULL)
SELECT * FROM {upsert_query("passengers", "named", "uci")}
"""

FEED_DELAYS = f"""
WITH {FEED_RECORDS}
SELECT received_at::DATE AS received_day, count(*) AS messages,
    count(*) FILTER (received_at > event_ts + INTERVAL 24 HOURS) AS late_messages,
    count(*) FILTER (event_ts IS NULL) AS untimed_messages,
    max(epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS max_delay_seconds
FROM records GROUP BY ALL
"""
