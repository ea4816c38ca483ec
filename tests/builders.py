"""Builders for small test inputs. All passengers, flights and airports are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from travel_mart.warehouse import TABLES, Warehouse


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def make_airport(
    airport_id: int, iata: str | None, country: str | None, **extra_fields
) -> dict:
    return {"airport_id": airport_id, "iata": iata, "country": country, **extra_fields}


def make_flight(flight_id: str, country: str | None = "Spain", **overrides) -> dict:
    """Build a flight row, by default a home-market flight on a Wednesday in spring."""
    return {
        "flight_id": flight_id,
        "departure_ts": at("2024-05-01 10:00"),
        "arrival_ts": at("2024-05-01 12:00"),
        "origin_airport": "AMS",
        "destination_airport": "MAD",
        "operating_airline": "KL",
        "origin_country": "Netherlands",
        "origin_utc_offset": 1.0,
        "destination_country": country,
        **overrides,
    }


def passenger(uci: str | None, age: int | None = 30, kind: str | None = "ADT") -> dict:
    return {"uci": uci, "age": age, "passenger_type": kind}


def make_booking(
    uci: str | None,
    flight_id: str,
    status: str | None = "CONFIRMED",
    time: str | None = "2024-04-01",
) -> dict:
    return {
        "uci": uci,
        "flight_id": flight_id,
        "booking_status": status,
        "event_ts": at(time),
    }


def make_product(
    status: str | None = "CONFIRMED", to: str | None = "MAD", **overrides
) -> dict:
    """Build a raw booking product, by default a home-market leg on a Friday in spring."""
    raw_flight = {
        "departureDate": "2025-04-25T09:30:00Z",
        "arrivalDate": "2025-04-25T12:00:00Z",
        "originAirport": "AMS",
        "destinationAirport": to,
        "operatingAirline": "KL",
    }
    return {"bookingStatus": status, "flight": {**raw_flight, **overrides}}


def make_payload(passengers: object, products: object) -> dict:
    travel_record = {"passengersList": passengers, "productsList": products}
    return {"DataElement": {"travelrecord": travel_record}}


def make_booking_line(time: str | None, passengers: object, products: object) -> str:
    return json.dumps({"timestamp": time, "event": make_payload(passengers, products)})


def make_message(
    time: str, passengers: list, products: list, received: str | None = None
) -> dict:
    """Build a feed message. The ``received`` time defaults to the event time."""
    return {
        "event_id": 0,
        "received_at": at(received or time),
        "event_time": f"{at(time):%Y-%m-%dT%H:%M:%S}.000Z",
        "payload": make_payload(passengers, products),
    }


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name].schema)), path
    )


def write_export(folder: Path, **tables: Iterable[Mapping]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_landing_files(warehouse: Warehouse, **tables: Iterable[Mapping]) -> None:
    """Add one Parquet file per table to the warehouse's landing directory."""
    for name, rows in tables.items():
        folder = Path(warehouse.landing.uri) / f"{name}.parquet"
        write_table(folder / "_incoming", name, rows)
        (folder / "_incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def overwrite_tables(warehouse: Warehouse, **tables: Iterable[Mapping]) -> None:
    """Overwrite warehouse or staging tables with the given rows."""
    for name, rows in tables.items():
        warehouse.table(name).replace(_create_table_df(warehouse, name, rows))


def append(warehouse: Warehouse, **tables: Iterable[Mapping]) -> None:
    """Append rows to warehouse tables, simulating a batch load or streaming write."""
    for name, rows in tables.items():
        warehouse.table(name).append(_create_table_df(warehouse, name, rows))


def _create_table_df(
    warehouse: Warehouse, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    schema = TABLES[name].schema
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return warehouse.spark.createDataFrame(arrow_table, schema)


def write_inbox_file(inbox: Path, name: str, *lines: str) -> None:
    (inbox / name).parent.mkdir(parents=True, exist_ok=True)
    (inbox / name).write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
