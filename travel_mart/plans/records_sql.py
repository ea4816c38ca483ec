"""DuckDB SQL common table expressions (CTEs) that parse and flatten booking records."""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_RECORD_PATH = "$.event.DataElement.travelrecord"


def event_time(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}\.\d{{3}}Z') AND {expr} NOT LIKE '0000%' "
        f"THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%gZ') END"
    )


def parse_flight_time(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}Z') AND {expr} NOT LIKE '0000%' "
        f"THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"
    )


def _has_type_mismatch(expected_type: str, *paths: str) -> str:
    """Build a SQL predicate that is true if any path holds a non-null value of the wrong JSON type."""
    actual_types = " || ".join(
        f"json_type(doc, '{path}')" if "*" in path else f"[json_type(doc, '{path}')]"
        for path in paths
    )
    return f"len(list_filter({actual_types}, lambda kind: kind NOT IN ('NULL', '{expected_type}'))) > 0"


_NUMBERS = " || ".join(
    f"json_extract(doc, '{_RECORD_PATH}.passengersList[*].{name}')"
    for name in ("age", "tattoo", "weight")
)
_NOT_LISTS = _has_type_mismatch(
    "ARRAY", f"{_RECORD_PATH}.passengersList", f"{_RECORD_PATH}.productsList"
)
_NOT_OBJECTS = _has_type_mismatch(
    "OBJECT",
    "$.event",
    "$.event.DataElement",
    _RECORD_PATH,
    f"{_RECORD_PATH}.passengersList[*]",
    f"{_RECORD_PATH}.productsList[*]",
    f"{_RECORD_PATH}.productsList[*].flight",
)

VALIDATED_LINES = f"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM booking_lines
),
judged_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(body, ' *') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN {_NOT_LISTS} OR {_NOT_OBJECTS} OR len(list_filter({_NUMBERS}, lambda number:
            json_type(number) <> 'NULL' AND (json_type(number) NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(number::VARCHAR AS INTEGER) IS NULL))) > 0 THEN 'wrong_type'
        ELSE 'accepted' END AS verdict
    FROM documents
)"""

LINE_RECORDS = f"""{VALIDATED_LINES},
records AS (
    SELECT line_id, file_name, {event_time("(doc ->> 'timestamp')")} AS event_ts,
        from_json(doc -> '{_RECORD_PATH}.passengersList', '[{{"uci": "VARCHAR", "age": "INTEGER",
            "category": "VARCHAR", "crid": "VARCHAR", "passengerType": "VARCHAR",
            "tattoo": "INTEGER", "weight": "INTEGER", "loyaltyTier": "VARCHAR"}}]')
            AS passenger_list,
        from_json(doc -> '{_RECORD_PATH}.productsList', '[{{"bookingStatus": "VARCHAR", "flight": {{
            "arrivalDate": "VARCHAR", "departureDate": "VARCHAR", "originAirport": "VARCHAR",
            "destinationAirport": "VARCHAR", "marketingAirline": "VARCHAR",
            "marketingFlightNumber": "VARCHAR", "marketingFlightSuffix": "VARCHAR",
            "operatingAirline": "VARCHAR", "operatingFlightNumber": "VARCHAR",
            "operatingFlightSuffix": "VARCHAR"}}}}]') AS product_list
    FROM judged_lines WHERE verdict = 'accepted'
)"""

FEED_RECORDS = f"""
records AS (
    SELECT event_id, received_at, {event_time("event_time")} AS event_ts,
        payload.DataElement.travelrecord.passengersList AS passenger_list,
        payload.DataElement.travelrecord.productsList AS product_list
    FROM booking_events
)"""

ENTRIES = f"""
passenger_entries AS (
    SELECT event_ts, passenger.* FROM (SELECT *, unnest(passenger_list) AS passenger FROM records)
),
product_entries AS (
    SELECT * EXCLUDE (flight), flight.*, md5(concat_ws('|', flight.arrivalDate,
        flight.departureDate, flight.originAirport, flight.destinationAirport,
        flight.operatingAirline)) AS flight_id
    FROM (
        SELECT *, product.bookingStatus AS booking_status, product.flight AS flight
        FROM (SELECT *, unnest(product_list) AS product FROM records)
    )
),
passenger_legs AS (
    SELECT *, passenger.uci AS uci
    FROM (SELECT *, unnest(passenger_list) AS passenger FROM product_entries)
),
sent_bookings AS (SELECT DISTINCT uci, flight_id, booking_status, event_ts FROM passenger_legs),
sent_passengers AS (
    SELECT uci, age, category, crid, passengerType AS passenger_type, tattoo, weight
    FROM passenger_entries
    QUALIFY row_number() OVER (PARTITION BY uci ORDER BY event_ts DESC NULLS LAST,
        age DESC NULLS LAST, category DESC NULLS LAST, crid DESC NULLS LAST,
        passengerType DESC NULLS LAST, tattoo DESC NULLS LAST, weight DESC NULLS LAST) = 1
),
sent_flights AS (
    SELECT flight_id, {parse_flight_time("arrivalDate")} AS arrival_ts,
        {parse_flight_time("departureDate")} AS departure_ts, originAirport AS origin_airport,
        destinationAirport AS destination_airport, marketingAirline AS marketing_airline,
        marketingFlightNumber AS marketing_flight_number,
        marketingFlightSuffix AS marketing_flight_suffix, operatingAirline AS operating_airline,
        operatingFlightNumber AS operating_flight_number,
        operatingFlightSuffix AS operating_flight_suffix
    FROM passenger_legs
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_ts DESC NULLS LAST,
        arrivalDate DESC NULLS LAST, departureDate DESC NULLS LAST, originAirport DESC NULLS LAST,
        destinationAirport DESC NULLS LAST, marketingAirline DESC NULLS LAST,
        marketingFlightNumber DESC NULLS LAST, marketingFlightSuffix DESC NULLS LAST,
        operatingAirline DESC NULLS LAST, operatingFlightNumber DESC NULLS LAST,
        operatingFlightSuffix DESC NULLS LAST) = 1
)"""

LINE_ENTRIES = f"{LINE_RECORDS},{ENTRIES}"
FEED_ENTRIES = f"{FEED_RECORDS},{ENTRIES}"
