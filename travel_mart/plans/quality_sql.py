"""DuckDB SQL equivalents of :mod:`travel_mart.plans.quality`."""

from travel_mart.plans.records_sql import (
    FEED_ENTRIES,
    VALIDATED_LINES,
    parse_flight_time,
)
from travel_mart.plans.trips_sql import latest

RAW_FIELD_COUNTS = f"""
WITH RECURSIVE {VALIDATED_LINES},
nodes AS (
    SELECT line_id, file_name, NULL::VARCHAR AS field_path, false AS is_member, doc AS node
    FROM documents WHERE doc IS NOT NULL
    UNION ALL
    SELECT line_id, file_name,
        CASE WHEN is_object THEN concat_ws('.', field_path, name) ELSE field_path END, is_object,
        child
    FROM (
        SELECT *, json_type(node) = 'OBJECT' AS is_object, unnest(json_keys(node)) AS name,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
)
SELECT field_path,
    CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_kind,
    count(DISTINCT line_id) AS line_count, min(file_name) AS first_file
FROM nodes WHERE is_member AND json_type(node) <> 'NULL' GROUP BY ALL
"""

INPUT_RULE_VIOLATIONS = f"""
WITH {FEED_ENTRIES},
party AS (SELECT event_id, unnest(passenger_list) AS passenger FROM records),
failures AS (
    SELECT 'event_time' AS rule_name, event_id FROM records WHERE event_ts IS NULL
    UNION SELECT 'no_passengers', event_id FROM records WHERE coalesce(len(passenger_list), 0) = 0
    UNION SELECT 'no_products', event_id FROM records WHERE coalesce(len(product_list), 0) = 0
    UNION SELECT 'uci', event_id FROM party WHERE coalesce(passenger.uci, '') = ''
    UNION SELECT 'passenger_type', event_id FROM party
        WHERE (passenger.passengerType IN ('ADT', 'CHD')) IS NOT TRUE
    UNION SELECT 'booking_status', event_id FROM product_entries
        WHERE (booking_status IN ('CONFIRMED', 'CANCELLED', 'WAITINGLIST', 'ONREQUEST',
            'SEATAVAILABLE', 'UNACCEPTED')) IS NOT TRUE
    UNION SELECT 'airport_code', event_id FROM product_entries
        WHERE (regexp_full_match(originAirport, '[A-Z]{{3}}')
            AND regexp_full_match(destinationAirport, '[A-Z]{{3}}')) IS NOT TRUE
    UNION SELECT 'flight_times', event_id FROM product_entries
        WHERE ({parse_flight_time("arrivalDate")} > {parse_flight_time("departureDate")}) IS NOT TRUE
)
SELECT rule_name, count(event_id) AS failed_events, (SELECT count(*) FROM records) AS checked_events
FROM (
    SELECT unnest(['event_time', 'no_passengers', 'no_products', 'uci', 'passenger_type',
        'booking_status', 'airport_code', 'flight_times']) AS rule_name
) LEFT JOIN failures USING (rule_name)
GROUP BY rule_name
"""

UNMATCHED_AIRPORTS = """
WITH uses AS (
    SELECT flight_id, 'origin' AS airport_role, origin_airport AS airport_code FROM flights
    UNION ALL SELECT flight_id, 'destination', destination_airport FROM flights
),
judged AS (
    SELECT *, CASE WHEN airport_code IS NULL THEN 'no_code'
        WHEN NOT EXISTS (SELECT 1 FROM airports WHERE iata = airport_code) THEN 'unknown'
        WHEN (SELECT count(*) FROM airports WHERE iata = airport_code) > 1 THEN 'ambiguous'
        WHEN EXISTS (SELECT 1 FROM airports
            WHERE iata = airport_code AND (country IS NULL OR utc_offset IS NULL))
            THEN 'incomplete' END AS problem
    FROM uses
)
SELECT airport_role, airport_code, problem, count(DISTINCT judged.flight_id) AS flight_count,
    count(flight_bookings.flight_id) AS booking_rows
FROM judged LEFT JOIN flight_bookings ON flight_bookings.flight_id = judged.flight_id
WHERE problem IS NOT NULL GROUP BY ALL
"""

ORPHAN_BOOKINGS = """
SELECT * FROM (
    SELECT uci, flight_id,
        NOT EXISTS (SELECT 1 FROM passengers p WHERE p.uci = b.uci) AS passenger_missing,
        NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = b.flight_id) AS flight_missing,
        count(*) AS booking_rows, max(event_ts) AS last_event_ts
    FROM flight_bookings b GROUP BY uci, flight_id
)
WHERE passenger_missing OR flight_missing
"""

FLIGHT_KEY_CONFLICTS = f"""
WITH {FEED_ENTRIES}
SELECT flight_id,
    count(DISTINCT [arrivalDate, departureDate, originAirport, destinationAirport,
        operatingAirline]) AS field_combinations,
    list_sort(list_distinct(list(operatingFlightNumber))) AS flight_numbers,
    count(*) AS product_entries
FROM product_entries GROUP BY flight_id HAVING field_combinations > 1 OR len(flight_numbers) > 1
"""

AMBIGUOUS_LATEST_STATUSES = """
SELECT uci, flight_id, event_ts, list_sort(list_distinct(list(booking_status))) AS statuses,
    bool_or(booking_status = 'CONFIRMED') AS involves_confirmed
FROM (
    SELECT * FROM flight_bookings WHERE uci IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY uci, flight_id ORDER BY event_ts DESC NULLS LAST) = 1
)
GROUP BY uci, flight_id, event_ts HAVING count(DISTINCT booking_status) > 1
"""

BOOKINGS_BY_REPORT_OUTCOME = f"""
SELECT CASE
        WHEN flights.flight_id IS NULL THEN 'flight_missing'
        WHEN operating_airline IS DISTINCT FROM 'KL' THEN 'other_market'
        WHEN origin_country <> 'Netherlands' THEN 'other_market'
        WHEN origin_country IS NULL THEN 'origin_unknown'
        WHEN upper(trim(booking_status, ' ')) IS DISTINCT FROM 'CONFIRMED' THEN 'not_confirmed'
        WHEN booking_status <> 'CONFIRMED' THEN 'status_misspelt'
        WHEN passengers.uci IS NULL THEN 'passenger_missing'
        ELSE 'counted' END AS outcome,
    count(*) AS bookings
FROM {latest()} LEFT JOIN flights USING (flight_id) LEFT JOIN passengers USING (uci) GROUP BY ALL
"""
