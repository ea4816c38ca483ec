"""DuckDB SQL equivalents of :mod:`travel_mart.plans.housekeeping`."""

from pyspark.sql.types import StructField

from travel_mart import schemas
from travel_mart.plans.housekeeping import PROFILED_TABLES
from travel_mart.warehouse import TABLES


def _column_profile_query(table: str, column: StructField) -> str:
    name = column.name
    text_expr = name if column.dataType == schemas.STRING else "NULL::VARCHAR"
    time_expr = name if column.dataType == schemas.TIMESTAMP_NTZ else "NULL::TIMESTAMP"
    number_expr = (
        "NULL::DOUBLE" if name in (text_expr, time_expr) else f"{name}::DOUBLE"
    )
    grouped_sql = f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"
    top_value_sql = f"{grouped_sql} ORDER BY count(*) DESC, {name} LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_values,
    coalesce((SELECT count(*) {top_value_sql}), 0) AS top_value_rows, (SELECT {text_expr} {top_value_sql}) AS top_text,
    min({number_expr}) AS min_number, max({number_expr}) AS max_number,
    min({time_expr}) AS min_ts, max({time_expr}) AS max_ts
FROM {table}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_query(table, column)
    for table in PROFILED_TABLES
    for column in TABLES[table].schema
)

HISTORY_AND_ARCHIVE = """
SELECT CASE WHEN departure_ts < TIMESTAMP '2024-07-01' AND (uci IS NULL OR row_number() OVER (
            PARTITION BY uci, flight_id
            ORDER BY event_ts DESC NULLS LAST, booking_status NULLS LAST) > 1)
        THEN 'archive' ELSE 'history' END AS stored_in,
    uci, flight_id, booking_status, event_ts
FROM flight_bookings LEFT JOIN flights USING (flight_id)
"""

LAPSED_PASSENGERS = """
WITH staged AS (SELECT uci FROM staged_passengers UNION SELECT uci FROM staged_bookings),
activity AS (
    SELECT uci, max(greatest(event_ts, departure_ts)) AS last_activity, count(*) AS booking_rows
    FROM flight_bookings LEFT JOIN flights USING (flight_id) WHERE uci IS NOT NULL GROUP BY uci
)
SELECT uci, last_activity,
    EXISTS (SELECT 1 FROM passengers WHERE passengers.uci = activity.uci) AS passenger_deleted,
    booking_rows AS booking_rows_deleted
FROM activity ANTI JOIN staged USING (uci) WHERE last_activity < TIMESTAMP '2024-01-01'
"""
