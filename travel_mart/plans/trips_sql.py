"""DuckDB SQL fragments for latest booking statuses, trips and trip metrics."""

HOME_MARKET_FILTER = "origin_country = 'Netherlands' AND operating_airline = 'KL'"

DEMOGRAPHY_AGGREGATES = """
    count(*) AS number_of_passengers,
    count(*) FILTER (passenger_type = 'ADT') AS number_of_adults,
    count(*) FILTER (passenger_type = 'CHD') AS number_of_children,
    sign(sum(age)) * ((200 * abs(sum(age)) + count(age)) // (2 * count(age))) / 100
        AS average_age"""


def latest(history_table: str = "flight_bookings") -> str:
    return f"""(
    SELECT * FROM {history_table} WHERE uci IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uci, flight_id
        ORDER BY event_ts DESC NULLS LAST, booking_status NULLS LAST) = 1
)"""


def confirmed(
    history_table: str = "flight_bookings", flights_table: str = "flights"
) -> str:
    return f"""(
    SELECT * FROM {latest(history_table)} JOIN {flights_table} USING (flight_id)
    WHERE booking_status = 'CONFIRMED'
)"""


def home_trips(
    history_table: str = "flight_bookings",
    flights_table: str = "flights",
    passengers_table: str = "passengers",
) -> str:
    return f"""(
    SELECT * FROM {confirmed(history_table, flights_table)} JOIN {passengers_table} USING (uci) WHERE {HOME_MARKET_FILTER}
)"""


def add_whole_hours(
    timestamp_expr: str = "departure_ts", offset_expr: str = "origin_utc_offset"
) -> str:
    return f"({timestamp_expr} + to_hours(trunc({offset_expr})::BIGINT))"


def season(timestamp_expr: str) -> str:
    return f"""CASE WHEN month({timestamp_expr}) IN (3, 4, 5) THEN 'Spring'
        WHEN month({timestamp_expr}) IN (6, 7, 8) THEN 'Summer'
        WHEN month({timestamp_expr}) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END"""


def calendar_columns(timestamp_expr: str) -> str:
    return f"(dayofweek({timestamp_expr}) + 1)::INTEGER AS day_of_week, {season(timestamp_expr)} AS season"
