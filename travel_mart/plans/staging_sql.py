"""DuckDB SQL equivalents of the queries in :mod:`travel_mart.plans.staging`."""

from travel_mart.plans.records_sql import (
    FEED_ENTRIES,
    FEED_RECORDS,
    VALIDATED_LINES,
    LINE_RECORDS,
    parse_flight_time,
)

RECORD_SUMMARIES = f"""
WITH {LINE_RECORDS}
SELECT line_id, file_name, event_ts,
    coalesce([passenger.uci FOR passenger IN passenger_list], []) AS ucis,
    coalesce([passenger.age FOR passenger IN passenger_list], []) AS ages,
    coalesce([product.bookingStatus FOR product IN product_list], []) AS booking_statuses,
    coalesce([product.flight.destinationAirport FOR product IN product_list], [])
        AS destination_airports
FROM records
"""

REJECTED_LINES = f"""
WITH {VALIDATED_LINES}
SELECT line_id, file_name, verdict AS reason, body
FROM judged_lines WHERE verdict IN ('malformed', 'wrong_type')
"""

LATEST_FEED_PASSENGERS = f"WITH {FEED_ENTRIES} SELECT * FROM sent_passengers"

LATEST_FEED_FLIGHTS = f"WITH {FEED_ENTRIES} SELECT * FROM sent_flights"

FLAT_PASSENGER_LEGS = f"""
WITH {FEED_RECORDS},
party AS (
    SELECT *, unnest(passenger_list) AS passenger,
        generate_subscripts(passenger_list, 1)::INTEGER AS passenger_position
    FROM records
),
legs AS (
    SELECT *, unnest(product_list) AS product,
        generate_subscripts(product_list, 1)::INTEGER AS product_position
    FROM party
)
SELECT event_id, passenger_position, product_position, event_ts, passenger.uci AS uci,
    passenger.age AS age, passenger.passengerType AS passenger_type,
    product.bookingStatus AS booking_status, product.flight.operatingAirline AS operating_airline,
    product.flight.originAirport AS origin_airport,
    product.flight.destinationAirport AS destination_airport,
    {parse_flight_time("product.flight.departureDate")} AS departure_ts,
    {parse_flight_time("product.flight.arrivalDate")} AS arrival_ts
FROM legs
"""
