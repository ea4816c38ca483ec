"""Column expressions for flight keys, distances and months."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    concat_ws,
    cos,
    lit,
    md5,
    radians,
    sin,
    sqrt,
)

from travel_mart.functions.times import month_index

# The source fields that make up the flight key, in the order in which they are hashed.
KEY_FIELDS = (
    "arrivalDate",
    "departureDate",
    "originAirport",
    "destinationAirport",
    "operatingAirline",
)

EARTH_RADIUS_KM = 6371.0


def flight_key(null_token: str | None = None) -> Column:
    """Return the MD5 hash of the raw :data:`KEY_FIELDS` columns joined by ``|``.

    Null fields are skipped to match the stored tables, so keys can collide for flights with nulls
    in different fields. Pass ``null_token`` as a placeholder for nulls to avoid these collisions.
    """
    fields = [col(name) for name in KEY_FIELDS]
    if null_token is not None:
        fields = [coalesce(field, lit(null_token)) for field in fields]
    return md5(concat_ws("|", *fields))


def great_circle_km(
    from_latitude: Column,
    from_longitude: Column,
    to_latitude: Column,
    to_longitude: Column,
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    sin_half_dlat = sin(radians(to_latitude - from_latitude) / 2)
    sin_half_dlon = sin(radians(to_longitude - from_longitude) / 2)
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    haversine = F.abs(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def flight_month(departure: Column, arrival: Column) -> Column:
    """Return the month index of the departure, falling back to the arrival, or 0 if both are null.

    The flight key skips null fields, so a flight with only one timestamp has the same key whether
    that is its departure or its arrival. The fallback gives both cases the same month too.
    """
    return coalesce(month_index(departure), month_index(arrival), lit(0))
