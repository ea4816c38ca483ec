"""DuckDB reference queries for :mod:`travel_mart.plans.airports`."""

from travel_mart.plans.trips_sql import calendar_columns, add_whole_hours

PARSED_AIRPORTS = r"""(
    SELECT
        CASE WHEN regexp_full_match(field[1], '[+-]?\d+') THEN try_cast(field[1] AS BIGINT) END
            AS airport_id,
        field[2] AS airport_name, field[3] AS city, field[4] AS country, field[5] AS iata,
        field[6] AS icao, number[7] AS latitude,
        number[8] AS longitude,
        CASE WHEN regexp_full_match(field[9], '[+-]?\d+') THEN try_cast(field[9] AS INTEGER) END
            AS altitude,
        number[10] AS utc_offset, field[11] AS dst, field[12] AS tz,
        field[13] AS airport_type, field[14] AS data_source
    FROM (
        SELECT list_transform(
            regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda text: nullif(nullif(
                CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '""', '"') ELSE text END,
                ''), '\N')) AS field,
            list_transform(field, lambda text: CASE WHEN isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END) AS number
        FROM airport_lines WHERE NOT regexp_full_match(body, ' *')
    )
)"""


def build_airport_lookup(airports: str = "airports") -> str:
    return f"""(
    SELECT * REPLACE (CASE WHEN tz IN (SELECT name FROM pg_timezone_names()) THEN tz END AS tz)
    FROM {airports} WHERE iata IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY iata ORDER BY airport_id NULLS LAST, country NULLS LAST, utc_offset NULLS LAST,
        tz NULLS FIRST) = 1
)"""


def with_airport_details(flights: str, airports: str = "airports") -> str:
    return f"""(
    SELECT f.*, o.country AS origin_country, o.utc_offset AS origin_utc_offset,
        d.country AS destination_country, d.utc_offset AS destination_utc_offset
    FROM {flights} f
    LEFT JOIN {build_airport_lookup(airports)} o ON o.iata = f.origin_airport
    LEFT JOIN {build_airport_lookup(airports)} d ON d.iata = f.destination_airport
)"""


ZONED_FLIGHTS = f"""(
    SELECT flights.*, timezone(tz, timezone('UTC', departure_ts)) AS zone_time
    FROM flights LEFT JOIN {build_airport_lookup()} ON iata = origin_airport
)"""

FLIGHT_LOCAL_TIMES = f"""
SELECT flight_id, {add_whole_hours()} AS whole_hour_time,
    departure_ts + to_minutes(round(origin_utc_offset * 60)::BIGINT) AS offset_time, zone_time,
    {calendar_columns(add_whole_hours())}, (dayofweek(zone_time) + 1)::INTEGER AS zone_day_of_week
FROM {ZONED_FLIGHTS}
"""

STALE_FLIGHT_AIRPORT_DETAILS = f"""
SELECT flight_id, fresh.origin_country, fresh.origin_utc_offset, fresh.destination_country,
    fresh.destination_utc_offset, flights.origin_country AS old_origin_country,
    flights.destination_country AS old_destination_country
FROM flights
JOIN {with_airport_details("(SELECT flight_id, origin_airport, destination_airport FROM flights)")} fresh
    USING (flight_id)
WHERE fresh.origin_country IS DISTINCT FROM flights.origin_country
    OR fresh.origin_utc_offset IS DISTINCT FROM flights.origin_utc_offset
    OR fresh.destination_country IS DISTINCT FROM flights.destination_country
    OR fresh.destination_utc_offset IS DISTINCT FROM flights.destination_utc_offset
"""

AIRPORT_EDITION_CHANGES = f"""
WITH compared AS (
    SELECT coalesce(a.iata, b.iata) AS airport_code,
        CASE WHEN a.iata IS NULL THEN 'added' WHEN b.iata IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        list_filter([
            CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
            CASE WHEN a.tz IS DISTINCT FROM b.tz THEN 'tz' END,
            CASE WHEN a.utc_offset IS DISTINCT FROM b.utc_offset THEN 'utc_offset' END
        ], lambda name: name IS NOT NULL) AS differs_in
    FROM {build_airport_lookup()} a FULL JOIN {build_airport_lookup(PARSED_AIRPORTS)} b ON a.iata = b.iata
)
SELECT *, (SELECT count(*) FROM flights WHERE origin_airport = airport_code)
    + (SELECT count(*) FROM flights WHERE destination_airport = airport_code) AS flight_ends
FROM compared WHERE change <> 'changed' OR len(differs_in) > 0
"""
