"""DuckDB SQL equivalents of :mod:`travel_mart.plans.journeys`."""

from travel_mart.plans.trips_sql import HOME_MARKET_FILTER, confirmed

_JOURNEYS = f"""
legs AS (
    SELECT *, row_number() OVER passenger AS leg_number,
        lag(origin_country) OVER passenger AS came_from_country,
        epoch_us(departure_ts) - epoch_us(lag(arrival_ts) OVER passenger) AS wait,
        coalesce(lag(destination_airport) OVER passenger = origin_airport
            AND lag(origin_airport) OVER passenger <> destination_airport
            AND wait BETWEEN 0 AND 86400000000, false) AS continues
    FROM {confirmed()}
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
        AND arrival_ts > departure_ts
    WINDOW passenger AS (PARTITION BY uci ORDER BY departure_ts, flight_id)
),
chained AS (
    SELECT uci, journey_number, first(flight_id ORDER BY leg_number) AS first_flight_id,
        first(origin_airport ORDER BY leg_number) AS origin_airport,
        last(destination_airport ORDER BY leg_number) AS destination_airport,
        first(departure_ts ORDER BY leg_number) AS departure_ts,
        last(arrival_ts ORDER BY leg_number) AS arrival_ts, count(*)::INTEGER AS leg_count,
        first(origin_country ORDER BY leg_number) AS origin_country,
        last(destination_country ORDER BY leg_number) AS destination_country
    FROM (
        SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY uci ORDER BY leg_number)
            AS journey_number
        FROM legs
    )
    GROUP BY uci, journey_number
)"""

HUB_CONNECTIONS = f"""
WITH {_JOURNEYS}
SELECT origin_airport AS hub_airport, came_from_country AS origin_country, destination_country,
    count(*) AS connections, avg(wait / 6e7) AS mean_wait_minutes
FROM legs WHERE continues GROUP BY 1, 2, 3
"""

PASSENGER_JOURNEYS = f"""
WITH {_JOURNEYS}
SELECT * EXCLUDE (journey_number, origin_country, destination_country) FROM chained
"""

NEW_ROUTE_CANDIDATES = f"""
WITH {_JOURNEYS}
SELECT destination_airport, count(*) AS journeys, count(DISTINCT uci) AS travellers,
    avg((epoch_us(arrival_ts) - epoch_us(departure_ts)) / 3.6e9) AS mean_hours
FROM chained ANTI JOIN (SELECT * FROM flights WHERE {HOME_MARKET_FILTER}) USING (destination_airport)
WHERE leg_count > 1 AND origin_country = 'Netherlands' GROUP BY ALL
"""

LENGTH_OF_STAY = f"""
WITH {_JOURNEYS},
visits AS (
    SELECT away.destination_country,
        (epoch_us(back.departure_ts) - epoch_us(away.arrival_ts)) / 8.64e10 AS length
    FROM chained away JOIN chained back
        ON back.uci = away.uci AND back.journey_number = away.journey_number + 1
    WHERE away.origin_country = 'Netherlands' AND back.departure_ts >= away.arrival_ts
        AND back.origin_airport = away.destination_airport
        AND back.destination_airport = away.origin_airport
)
SELECT destination_country, count(*) AS stays, avg(length) AS mean_days,
    count(*) FILTER (length < 7) AS under_a_week
FROM visits GROUP BY ALL
"""

OVERLAPPING_LEGS = f"""
WITH {_JOURNEYS}
SELECT leg.uci, leg.flight_id, earlier.flight_id AS earlier_flight_id,
    epoch(least(leg.arrival_ts, earlier.arrival_ts) - leg.departure_ts) / 60 AS overlap_minutes,
    leg.origin_airport = earlier.origin_airport
        AND leg.destination_airport = earlier.destination_airport AS same_route,
    leg.uci = '0000000000000000' AS is_group_seat
FROM legs leg JOIN legs earlier ON earlier.uci = leg.uci
    AND earlier.leg_number < leg.leg_number AND leg.departure_ts < earlier.arrival_ts
QUALIFY row_number() OVER (PARTITION BY leg.uci, leg.flight_id
    ORDER BY earlier.arrival_ts DESC, earlier.flight_id DESC) = 1
"""
