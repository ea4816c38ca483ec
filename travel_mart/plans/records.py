"""Flatten nested booking records into passengers, flights and bookings.

A record lists a party's passengers and products (flight legs). Every passenger is booked on every
product. Arrays are pruned to the required fields before being exploded, so scans read only those
fields. The flight key is hashed once per product rather than once per passenger.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrays_zip, col, explode, inline

from travel_mart import schemas
from travel_mart.functions.flights import KEY_FIELDS, flight_key
from travel_mart.functions.times import flight_time
from travel_mart.operators.picking import greatest_per_key

PASSENGER_COLUMNS = dict(zip(schemas.RAW_PASSENGER.names, schemas.PASSENGER.names))
FLIGHT_COLUMNS = dict(zip(schemas.RAW_FLIGHT.names, schemas.STAGED_FLIGHT.names[1:]))


def explode_passengers(
    records: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per passenger entry, with ``event_ts`` followed by the renamed source fields."""
    fields = [
        col(f"passengers.{source_name}").alias(target_name)
        for source_name, target_name in (column_mapping or PASSENGER_COLUMNS).items()
    ]
    return records.select("event_ts", inline(arrays_zip(*fields)))


def explode_products(records: DataFrame, *flight_fields: str) -> DataFrame:
    """Return one row per product, with ``flight_id``, ``booking_status`` and the party's ``ucis``.

    The raw key fields and any additional ``flight_fields`` keep their source names.
    """
    field_names = dict.fromkeys([*KEY_FIELDS, *flight_fields])
    products = arrays_zip(
        col("products.bookingStatus").alias("booking_status"),
        *[col(f"products.flight.{name}").alias(name) for name in field_names],
    )
    passthrough_cols = [
        name for name in records.columns if name not in ("passengers", "products")
    ]
    entries = records.select(
        *passthrough_cols, col("passengers.uci").alias("ucis"), inline(products)
    )
    return entries.withColumn("flight_id", flight_key())


def explode_by_passenger(products: DataFrame) -> DataFrame:
    """Explode ``ucis`` into one row per product entry and passenger."""
    return products.withColumn("uci", explode("ucis")).drop("ucis")


def extract_booking_rows(records: DataFrame) -> DataFrame:
    """Return one status row per passenger and product, without deduplicating."""
    return explode_by_passenger(explode_products(records)).select(
        *schemas.BOOKING.names
    )


def get_latest_passengers(entries: DataFrame) -> DataFrame:
    """Return each passenger's latest full entry, breaking ties by greatest value in column order."""
    return greatest_per_key(entries, ["uci"]).drop("event_ts")


def get_latest_flights(records: DataFrame) -> DataFrame:
    """Return the latest version of each booked flight, breaking ties by greatest raw field values."""
    return parse_flight_entries(get_latest_flight_entries(records))


def get_latest_flight_entries(records: DataFrame) -> DataFrame:
    """Return each booked flight's latest entry: ``flight_id``, ``event_ts`` and the raw fields.

    Flight details repeat in every booking, so entries are deduplicated before the key is hashed.
    """
    booked_products = explode_products(records, *FLIGHT_COLUMNS).filter(
        array_size("ucis") > 0
    )
    variants = booked_products.groupBy(*FLIGHT_COLUMNS).agg(
        F.max("event_ts").alias("event_ts")
    )
    keyed_variants = variants.select(
        flight_key().alias("flight_id"), "event_ts", *FLIGHT_COLUMNS
    )
    return greatest_per_key(keyed_variants, ["flight_id"])


def parse_flight_entries(entries: DataFrame) -> DataFrame:
    """Rename columns and parse timestamps to match the staged flight schema."""
    renamed = entries.drop("event_ts").withColumnsRenamed(FLIGHT_COLUMNS)
    return renamed.withColumns(
        {name: flight_time(col(name)) for name in ("arrival_ts", "departure_ts")}
    )
