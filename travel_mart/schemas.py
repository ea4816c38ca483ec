"""Schemas for the source data and the stored tables.

Schemas are never inferred, so a table's schema does not depend on which fields the input contains.
Timestamps are stored in UTC as ``timestamp_ntz``, so the session time zone does not affect them.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RAW_PASSENGER = struct(
    uci=STRING,
    age=INT,
    category=STRING,
    crid=STRING,
    passengerType=STRING,
    tattoo=INT,
    weight=INT,
)

RAW_FLIGHT = struct(
    arrivalDate=STRING,
    departureDate=STRING,
    originAirport=STRING,
    destinationAirport=STRING,
    marketingAirline=STRING,
    marketingFlightNumber=STRING,
    marketingFlightSuffix=STRING,
    operatingAirline=STRING,
    operatingFlightNumber=STRING,
    operatingFlightSuffix=STRING,
)


def booking_payload(extra_passenger_fields: Iterable[str] = ()) -> StructType:
    """Build the schema of a booking's ``event`` field, with optional extra passenger string fields."""
    extra_schema = struct(**dict.fromkeys(extra_passenger_fields, STRING))
    travel_record = struct(
        passengersList=ArrayType(
            StructType(RAW_PASSENGER.fields + extra_schema.fields)
        ),
        productsList=ArrayType(struct(bookingStatus=STRING, flight=RAW_FLIGHT)),
    )
    return struct(DataElement=struct(travelrecord=travel_record))


BOOKING_LINE = struct(line_id=LONG, file_name=STRING, body=STRING)

FEED_MESSAGE = struct(
    event_id=LONG,
    received_at=TIMESTAMP_NTZ,
    event_time=STRING,
    payload=booking_payload(),
)

ARCHIVED_FILE = struct(file_name=STRING, archived_at=TIMESTAMP_NTZ)

BINARY_FILE = struct(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)

AIRPORT_LINE = struct(line_id=LONG, body=STRING)

AIRPORT = struct(
    airport_id=LONG,
    airport_name=STRING,
    city=STRING,
    country=STRING,
    iata=STRING,
    icao=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
    utc_offset=DOUBLE,
    dst=STRING,
    tz=STRING,
    airport_type=STRING,
    data_source=STRING,
)

PASSENGER = struct(
    uci=STRING,
    age=INT,
    category=STRING,
    crid=STRING,
    passenger_type=STRING,
    tattoo=INT,
    weight=INT,
)

STAGED_FLIGHT = struct(
    flight_id=STRING,
    arrival_ts=TIMESTAMP_NTZ,
    departure_ts=TIMESTAMP_NTZ,
    origin_airport=STRING,
    destination_airport=STRING,
    marketing_airline=STRING,
    marketing_flight_number=STRING,
    marketing_flight_suffix=STRING,
    operating_airline=STRING,
    operating_flight_number=STRING,
    operating_flight_suffix=STRING,
)

FLIGHT_AIRPORT_DETAILS = struct(
    origin_country=STRING,
    origin_utc_offset=DOUBLE,
    destination_country=STRING,
    destination_utc_offset=DOUBLE,
)

FLIGHT = StructType(STAGED_FLIGHT.fields + FLIGHT_AIRPORT_DETAILS.fields)

BOOKING = struct(
    uci=STRING, flight_id=STRING, booking_status=STRING, event_ts=TIMESTAMP_NTZ
)
