"""Small warehouse tables full of edge cases: nulls, ties, duplicates, boundary values and hot keys.

All data, including the malformed lines, is synthetic and deterministic.
"""

import hashlib
from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    make_airport,
    at,
    make_booking,
    make_flight,
    make_booking_line,
    make_payload,
)
from travel_mart import schemas
from travel_mart.functions.flights import KEY_FIELDS

GROUP_BOOKING_UCI = "0000000000000000"
UCIS = (
    [GROUP_BOOKING_UCI] * 12
    + [f"P{n:02}" for n in range(20)]
    + ["p01", "P01 ", "Ü", "", None]
)
STATUSES = ["CONFIRMED"] * 9 + ["CANCELLED", "CANCELLED", "WAITINGLIST", "ONREQUEST"]
STATUSES += ["Confirmed", "CONFIRMED ", "", "ZZZ", None]

AIRPORTS = [
    make_airport(
        5, "AMS", "Netherlands", utc_offset=1.0, tz="Europe/Amsterdam", latitude=52.3
    ),
    make_airport(9, "AMS", "Elsewhere", utc_offset=9.0, tz="Asia/Tokyo", latitude=35.0),
    make_airport(
        10, "EIN", "Netherlands", utc_offset=None, tz="Europe/Nowhere", latitude=51.4
    ),
    make_airport(11, "DEL", "India", utc_offset=5.5, tz="Asia/Kolkata", latitude=28.6),
    make_airport(
        12, "YYT", "Canada", utc_offset=-3.5, tz="America/St_Johns", latitude=47.6
    ),
    make_airport(13, "ABJ", "Côte d'Ivoire", utc_offset=0.0, tz=None, latitude=None),
    make_airport(14, "NOC", None, utc_offset=5.75, tz="", latitude=-52.3),
    make_airport(15, None, "Spain", utc_offset=1.0, tz="Europe/Madrid", latitude=40.5),
]
ORIGINS = ["AMS"] * 9 + ["DEL"] * 4 + ["YYT"] * 3 + ["EIN", "NOC", "ams", None]
DESTINATIONS = ["AMS"] * 4 + ["DEL"] * 4 + ["YYT"] * 3 + ["ABJ", "NOC", "ZZZ", None]

AIRPORT_LINES = [
    r'5,"Home, ""Main""","Amsterdam","Netherlands","AMS",\N,52.3,4.8,-11,2,"E","Europe/Amsterdam"',
    r'x,"No id","Delhi","Bharat","DEL","",28.6,77.1,high,5.5,"N","Asia/Kolkata","airport","User"',
    r'11,"Capital","Delhi","India","DEL",,28.6,77.1,777,5.5,"N","Asia/Kolkata","airport","User",1',
    r'20,"São Novo","São Novo","Brazil","NEW"',
    r'20,"São Novo","São Novo","Brazil","NEW"',
    "",
    "   ",
]

MALFORMED_LINES = [
    "",
    "  ",
    "not json",
    "[]",
    "null",
    "{}",
    '{"timestamp": "2025-01-08T',
    '{"timestamp": "2025-01-08T',
    '{"event": 3}',
    '{"notes": [[{"deep": true}], 1, {"deep": "é"}], "a.b": null}',
    make_booking_line(None, [{"uci": "P01", "age": "thirty"}], []),
    make_booking_line(None, {"uci": "P01"}, []),
]

# Departures cluster around season, DST and month boundaries, plus one date a year earlier.
DEPARTURE_DAYS = [
    "2023-05-31 10:30",
    "2024-05-31 10:30",
    "2024-03-09 20:30",
    "2024-10-26 13:30",
]
# Events cluster around the planning period boundaries and in New York's DST gap.
EVENT_TIMES = [
    *map(
        at, ["2024-02-29 23:59:59.999", "2024-03-01", "2024-03-10 02:30", "2024-09-30"]
    ),
    *map(
        at,
        [
            "2024-09-30 00:00:00.001",
            "2024-10-01",
            "2023-04-01 10:30",
            "1969-12-31 23:00",
        ],
    ),
    *[at("2024-05-31 10:30") - timedelta(days=days) for days in (0, 1, 7, 30, 45)],
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00:00Z",
    "2025-01-08 07:50:05",
    "2025-01-08T24:00:00.000Z",
]

# Layovers of zero, exactly 24 hours, and 24 hours plus one second. The stored countries are stale.
ITINERARY = [
    ("AMS", "DEL", "2024-08-01 00:00", "2024-08-01 08:00"),
    ("DEL", "NOC", "2024-08-01 08:00", "2024-08-01 10:00"),
    ("NOC", "FAR", "2024-08-02 10:00", "2024-08-02 11:00"),
    ("FAR", "YYT", "2024-08-03 11:00:01", "2024-08-03 12:00"),
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    raw_flights = [_random_raw_flight(rng) for _ in range(170)]
    flights = list(
        {row["flight_id"]: row for row in map(_to_flight_row, raw_flights)}.values()
    )
    flight_ids = [row["flight_id"] for row in flights]
    history = [
        _random_booking(rng, flight_ids + flight_ids[:3] * 30) for _ in range(1500)
    ]
    staged = [_random_booking(rng, flight_ids) for _ in range(200)] + history[:30]
    distinct_ucis = list(dict.fromkeys(UCIS))
    legs = [_make_leg(*leg) for leg in ITINERARY]
    transfers = [make_booking("TRANSFERS", leg["flight_id"]) for leg in legs]
    lapsed = [
        make_booking("LAPSED", "unstored", time=time)
        for time in ("2023-12-31 23:59:59", None)
    ]

    records = [
        _random_record(rng, raw_flights[:12] + raw_flights[-4:]) for _ in range(200)
    ]
    records += records[:20]
    bodies = [make_booking_line(*record) for record in records] + MALFORMED_LINES
    return {
        "airports": [
            {"longitude": row["airport_id"] * 25.0 - 175, **row} for row in AIRPORTS
        ],
        "airport_lines": [
            {"line_id": n, "body": body} for n, body in enumerate(AIRPORT_LINES)
        ],
        "flights": flights[:-15] + legs,
        "staged_flights": [
            {**row, "marketing_flight_suffix": rng.choice([None, None, ""])}
            for row in flights[-45:-5]
        ],
        "passengers": [
            _random_passenger_row(rng, uci)
            for uci in distinct_ucis
            if uci not in distinct_ucis[3:6]
        ],
        "staged_passengers": [
            _random_passenger_row(rng, uci) for uci in distinct_ucis[5::2]
        ],
        "flight_bookings": history + history[:100] + transfers + lapsed,
        "staged_bookings": list({tuple(row.values()): row for row in staged}.values()),
        "booking_events": [
            _random_message(rng, n, *record) for n, record in enumerate(records)
        ],
        "booking_lines": [
            {"line_id": n, "file_name": f"part {n % 4}.json", "body": body}
            for n, body in enumerate(bodies)
        ],
        "archived_files": [
            {"file_name": "part 1.json", "archived_at": at("2025-01-01")}
        ],
    }


def _make_leg(origin: str, destination: str, departure: str, arrival: str) -> dict:
    return make_flight(
        f"{origin}-{destination}",
        origin_airport=origin,
        destination_airport=destination,
        departure_ts=at(departure),
        arrival_ts=at(arrival),
        operating_airline="AF",
    )


def _random_raw_flight(rng: Random) -> dict:
    departure = at(rng.choice(DEPARTURE_DAYS)) + timedelta(hours=3 * rng.randrange(40))
    arrival = departure + timedelta(hours=rng.choice([3] * 8 + [1.25, 6, 0, -1]))

    def to_raw_timestamp(time: datetime) -> str | None:
        return (
            f"{time:%Y-%m-%dT%H:%M:%SZ}"
            if rng.random() < 0.95
            else rng.choice(INVALID_TIMESTAMPS)
        )

    origin = rng.choice(ORIGINS)
    return {
        "arrivalDate": to_raw_timestamp(arrival),
        "departureDate": to_raw_timestamp(departure),
        "originAirport": origin,
        "destinationAirport": rng.choice(
            DESTINATIONS + ["FAR"] * 8 * (origin == "DEL")
        ),
        "operatingAirline": rng.choice(["KL"] * 8 + ["AF", "kl", None]),
    }


def _to_flight_row(sent: dict) -> dict:
    key = "|".join(sent[name] for name in KEY_FIELDS if sent[name] is not None)
    row = {
        "flight_id": hashlib.md5(key.encode()).hexdigest(),
        "operating_airline": sent["operatingAirline"],
    }
    for event, role in {"departure": "origin", "arrival": "destination"}.items():
        raw_ts, iata = sent[f"{event}Date"], sent[f"{role}Airport"]
        airport = next(
            (entry for entry in AIRPORTS if iata and entry["iata"] == iata), {}
        )
        row[f"{event}_ts"] = (
            None if raw_ts in INVALID_TIMESTAMPS else at(raw_ts.removesuffix("Z"))
        )
        row[f"{role}_airport"] = iata
        row[f"{role}_country"] = airport.get("country")
        row[f"{role}_utc_offset"] = airport.get("utc_offset")
    return row


def _random_raw_passenger(rng: Random, uci: str | None) -> dict:
    return {
        "uci": uci,
        "age": rng.choice([30, 30, 30, 31, 9, 0, 119, 120, -1, 999, None]),
        "category": rng.choice(["ECONOMY"] * 4 + ["BUSINESS", None]),
        "crid": rng.choice(["C1", "C2", None]),
        "passengerType": rng.choice(["ADT"] * 6 + ["CHD", "INF", "Adt", None]),
        "tattoo": rng.choice([1, 2, None]),
        "weight": rng.choice([70, None]),
        "loyaltyTier": rng.choice(["GOLD", None]),
    }


def _random_passenger_row(rng: Random, uci: str | None) -> dict:
    return dict(zip(schemas.PASSENGER.names, _random_raw_passenger(rng, uci).values()))


def _random_booking(rng: Random, flight_ids: list[str]) -> dict:
    choices = (UCIS, flight_ids, STATUSES, EVENT_TIMES)
    return dict(zip(schemas.BOOKING.names, map(rng.choice, choices)))


def _random_record(
    rng: Random, flights: list[dict]
) -> tuple[str | None, list | None, list | None]:
    def random_list(make_item) -> list | None:
        size = rng.choice([1, 1, 1, 2, 2, 3, 3, 0, None])
        if size is None:
            return None
        return [make_item() if rng.random() < 0.95 else None for _ in range(size)]

    def random_product() -> dict:
        booked_flight = {
            **rng.choice(flights),
            "marketingAirline": rng.choice(["KL", "AF", None]),
            "operatingFlightNumber": rng.choice(["0298"] * 20 + ["298", None]),
        }
        flight = rng.choice(
            [booked_flight] * 20 + [None, {"originAirport": "X"}, {"arrivalDate": "X"}]
        )
        return {"bookingStatus": rng.choice(STATUSES), "flight": flight}

    day = rng.randrange(1, 10)
    time_of_day = rng.choice(["00:00:00.000", "02:30:00.250"])
    time = (
        f"2025-03-0{day}T{time_of_day}Z"
        if rng.random() < 0.9
        else rng.choice(INVALID_TIMESTAMPS)
    )
    return (
        time,
        random_list(lambda: _random_raw_passenger(rng, rng.choice(UCIS))),
        random_list(random_product),
    )


def _random_message(
    rng: Random, event_id: int, time: str | None, *payload_lists: list | None
) -> dict:
    created_at = at(
        "2025-03-05" if time in INVALID_TIMESTAMPS else time.removesuffix("Z")
    )
    delay = timedelta(hours=rng.choice([0, 0, 0, 0.5, 24, 24.001, 900, -0.5, -72]))
    return {
        "event_id": event_id,
        "received_at": created_at + delay,
        "event_time": time,
        "payload": make_payload(*payload_lists),
    }
