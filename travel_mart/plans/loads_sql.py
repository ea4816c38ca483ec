"""DuckDB SQL equivalents of :mod:`travel_mart.plans.loads`."""

from travel_mart import schemas
from travel_mart.plans.airports_sql import with_airport_details
from travel_mart.plans.records_sql import LINE_ENTRIES


def upsert_query(target: str, source: str, key: str) -> str:
    return f"""(
    SELECT * FROM {target} kept
    WHERE NOT EXISTS (SELECT 1 FROM {source} sent WHERE sent.{key} IS NOT DISTINCT FROM kept.{key})
    UNION ALL BY NAME SELECT * FROM {source}
)"""


MERGED_FLIGHTS = f"SELECT * FROM {upsert_query('flights', with_airport_details('staged_flights'), 'flight_id')}"

MERGED_PASSENGERS = (
    f"SELECT * FROM {upsert_query('passengers', 'staged_passengers', 'uci')}"
)

MERGED_BOOKINGS = """
SELECT * FROM flight_bookings
UNION ALL (SELECT * FROM staged_bookings EXCEPT SELECT * FROM flight_bookings)
"""

PASSENGERS_WITH_LOYALTY_TIER = f"""
WITH {LINE_ENTRIES},
delivered AS (
    SELECT uci, age, category, crid, passengerType AS passenger_type, tattoo, weight,
        loyaltyTier AS loyalty_tier
    FROM passenger_entries
    QUALIFY row_number() OVER (PARTITION BY uci ORDER BY event_ts DESC NULLS LAST,
        age DESC NULLS LAST, category DESC NULLS LAST, crid DESC NULLS LAST,
        passengerType DESC NULLS LAST, tattoo DESC NULLS LAST, weight DESC NULLS LAST,
        loyaltyTier DESC NULLS LAST) = 1
)
SELECT * FROM {upsert_query("passengers", "delivered", "uci")}
"""

BOOKINGS_PER_DAY = """
SELECT event_ts::DATE AS event_day, count(*) AS row_count, min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts
FROM flight_bookings GROUP BY ALL
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN sent.{name} IS DISTINCT FROM kept.{name} THEN '{name}' END"
    for name in schemas.FLIGHT.names
)

FLIGHT_MERGE_CHANGES = f"""
WITH compared AS (
    SELECT sent.flight_id, kept.flight_id IS NULL AS is_new,
        list_sort(list_distinct([{_DIFFERING_COLUMNS}])) AS differing
    FROM {with_airport_details("staged_flights")} sent
    LEFT JOIN flights kept ON kept.flight_id = sent.flight_id
)
SELECT flight_id,
    CASE WHEN is_new THEN 'insert' WHEN len(differing) > 0 THEN 'update' ELSE 'unchanged' END
        AS merge_action,
    CASE WHEN is_new THEN [] ELSE differing END AS changed_columns
FROM compared
"""

PASSENGERS_UNDONE_BY_ROLLBACK = f"""
WITH loaded AS ({MERGED_PASSENGERS})
SELECT 2 AS table_version, * FROM (SELECT * FROM loaded EXCEPT SELECT * FROM passengers)
UNION ALL
SELECT 1, * FROM (SELECT * FROM passengers EXCEPT SELECT * FROM loaded)
"""
