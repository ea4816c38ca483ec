"""Check jobs against hand-computed results on synthetic rows covering ties, nulls and boundaries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from math import pi

import pytest

from tests.builders import (
    make_airport,
    at,
    make_booking,
    make_flight,
    make_message,
    passenger,
    make_product,
    write_export,
)
from tests.support import assert_same_rows
from travel_mart.plans import airports, demand, history, journeys, quality

COUNTRIES = {
    "AMS": "Netherlands",
    "MAD": "Spain",
    "LIM": "Peru",
    "XXX": None,
    None: None,
}
MAY = date(2024, 5, 1)
GROUP = journeys.GROUP_SEATS


def make_leg(flight_id, origin, destination, departure, arrival, **overrides):
    """Build a May 2024 flight from departure and arrival strings such as ``"01 08:00"``."""
    times = {
        "departure_ts": at(f"2024-05-{departure}"),
        "arrival_ts": at(f"2024-05-{arrival}"),
    }
    route = {"origin_airport": origin, "destination_airport": destination}
    origin_fields = {"origin_country": COUNTRIES[origin]}
    return make_flight(
        flight_id,
        COUNTRIES[destination],
        **times,
        **route,
        **origin_fields,
        **overrides,
    )


def make_booking_history(uci, flight_id, *updates):
    """Build a booking's status history from (status, day in April 2024) pairs."""
    return [
        make_booking(uci, flight_id, status, day and f"2024-04-{day}")
        for status, day in updates
    ]


def tied(uci, flight_id):
    """Build CONFIRMED and CANCELLED rows with the same timestamp; the tie resolves to CANCELLED."""
    return make_booking_history(
        uci, flight_id, ("CONFIRMED", "01"), ("CANCELLED", "01")
    )


JOURNEY_TABLES = {
    "flights": [
        make_leg("out", "AMS", "MAD", "01 08:00", "01 10:00"),
        make_leg("a day later", "MAD", "LIM", "02 10:00", "02 20:00"),
        make_leg("a second more", "MAD", "LIM", "02 10:00:01", "02 20:00"),
        make_leg("at once", "MAD", "XXX", "01 10:00", "01 11:00"),
        make_leg("back", "MAD", "AMS", "01 22:00", "01 23:00"),
        make_leg("home", "LIM", "AMS", "09 20:00", "10 08:00"),
        make_leg("nowhere", "MAD", None, "01 12:00", "01 13:00"),
    ],
    "flight_bookings": [
        *[
            make_booking("A", flight_id)
            for flight_id in ("out", "nowhere", "a day later", "home")
        ],
        *[make_booking("B", flight_id) for flight_id in ("out", "a second more")],
        *[make_booking("C", flight_id) for flight_id in ("out", "at once")],
        *[
            make_booking(uci, flight_id)
            for uci in ("D", None)
            for flight_id in ("out", "back")
        ],
        *tied("B", "at once"),
    ],
}

BOOKING_HISTORY_TABLES = {
    "flights": [make_flight("f"), make_flight("empty", None)],
    "flight_bookings": [
        *make_booking_history(
            "A",
            "f",
            ("WAITINGLIST", "01"),
            ("WAITINGLIST", "02"),
            ("CONFIRMED", "24 10:00"),
        ),
        *make_booking_history(
            "B", "f", ("CONFIRMED", "01"), ("CANCELLED", "24 10:00:01")
        ),
        *make_booking_history("C", "f", ("ONREQUEST", None)),
        *make_booking_history("D", "f", (None, "01")),
        *make_booking_history(None, "f", ("CONFIRMED", "01")),
        *tied("T", "f"),
    ],
}

CASES = {
    "passenger_journeys": (
        journeys.passenger_journeys,
        JOURNEY_TABLES,
        [
            (
                "A",
                "out",
                "AMS",
                "LIM",
                at("2024-05-01 08:00"),
                at("2024-05-02 20:00"),
                2,
            ),
            (
                "A",
                "home",
                "LIM",
                "AMS",
                at("2024-05-09 20:00"),
                at("2024-05-10 08:00"),
                1,
            ),
            (
                "B",
                "out",
                "AMS",
                "MAD",
                at("2024-05-01 08:00"),
                at("2024-05-01 10:00"),
                1,
            ),
            (
                "B",
                "a second more",
                "MAD",
                "LIM",
                at("2024-05-02 10:00:01"),
                at("2024-05-02 20"),
                1,
            ),
            (
                "C",
                "out",
                "AMS",
                "XXX",
                at("2024-05-01 08:00"),
                at("2024-05-01 11:00"),
                2,
            ),
            (
                "D",
                "out",
                "AMS",
                "MAD",
                at("2024-05-01 08:00"),
                at("2024-05-01 10:00"),
                1,
            ),
            (
                "D",
                "back",
                "MAD",
                "AMS",
                at("2024-05-01 22:00"),
                at("2024-05-01 23:00"),
                1,
            ),
        ],
    ),
    "hub_connections": (
        journeys.hub_connections,
        JOURNEY_TABLES,
        [
            ("MAD", "Netherlands", "Peru", 1, 1440.0),
            ("MAD", "Netherlands", None, 1, 0.0),
        ],
    ),
    "new_route_candidates": (
        journeys.new_route_candidates,
        JOURNEY_TABLES
        | {
            "flights": [
                *JOURNEY_TABLES["flights"],
                make_leg("direct", "AMS", "XXX", "01", "02"),
            ]
        },
        [("LIM", 1, 1, 36.0)],
    ),
    "length_of_stay": (
        journeys.length_of_stay,
        JOURNEY_TABLES,
        [("Peru", 1, 7.0, 0), ("Spain", 1, 0.5, 1)],
    ),
    "double_bookings": (
        journeys.double_bookings,
        {
            "flights": [
                make_leg("long", "AMS", "LIM", "01 08:00", "01 20:00"),
                make_leg("twin", "AMS", "LIM", "01 08:00", "01 09:00"),
                make_leg("early", "AMS", "MAD", "01 09:00", "01 10:00"),
                make_leg("noon", "AMS", "MAD", "01 12:00", "01 13:00"),
                make_leg("on landing", "LIM", "MAD", "01 20:00", "02 06:00"),
            ],
            "flight_bookings": [
                *[
                    make_booking("A", flight_id)
                    for flight_id in ("long", "early", "noon", "on landing")
                ],
                *[
                    make_booking(uci, flight_id)
                    for uci in (GROUP, None)
                    for flight_id in ("long", "twin")
                ],
            ],
        },
        [
            ("A", "early", "long", 60.0, False, False),
            ("A", "noon", "long", 60.0, False, False),
            (GROUP, "twin", "long", 60.0, True, True),
        ],
    ),
    "flight_loads": (
        demand.flight_loads,
        BOOKING_HISTORY_TABLES,
        [
            ("f", "AMS", "MAD", at("2024-05-01 10:00"), 1, 2, 1, 1),
            ("empty", "AMS", "MAD", at("2024-05-01 10:00"), 0, 0, 0, 0),
        ],
    ),
    "cancellation_rates": (
        demand.cancellation_rates,
        BOOKING_HISTORY_TABLES,
        [("Spain", 5, 3, 2, 1, 1, 2 / 3)],
    ),
    "booking_curve": (
        partial(demand.booking_curve, days_before=(31, 8, 7, 0)),
        BOOKING_HISTORY_TABLES,
        [("Spain", 31, 0), ("Spain", 8, 1), ("Spain", 7, 2), ("Spain", 0, 1)]
        + [(None, days, 0) for days in (31, 8, 7, 0)],
    ),
    "route_monthly_demand": (
        demand.route_monthly_demand,
        {
            "flights": [
                make_flight("f", departure_ts=at("2024-05-31 23:59:59")),
                make_flight("june", departure_ts=at("2024-06-01")),
                make_flight("old", departure_ts=at("2023-05-01")),
                make_flight("undated", departure_ts=None),
            ],
            "flight_bookings": [make_booking(uci, "old") for uci in "AB"]
            + BOOKING_HISTORY_TABLES["flight_bookings"],
        },
        [
            ("AMS", "MAD", date(2023, 5, 1), 1, 2, None, None),
            ("AMS", "MAD", MAY, 1, 1, 2, -0.5),
            ("AMS", "MAD", date(2024, 6, 1), 1, 0, None, None),
        ],
    ),
    "booking_pace": (
        partial(demand.booking_pace, as_of="2024-04-23"),
        {
            "flights": [
                make_flight("f"),
                make_flight("g", None),
                make_flight("old", departure_ts=at("2023-05-09")),
            ],
            "flight_bookings": [
                *BOOKING_HISTORY_TABLES["flight_bookings"],
                *[make_booking(uci, "old", time="2023-04-23 23:59:59") for uci in "AB"],
                make_booking("C", "old", time="2023-04-24"),
                make_booking("A", "g"),
            ],
        },
        [("Spain", MAY, 1, 2, -0.5), (None, MAY, 1, 0, None)],
    ),
    "passenger_kilometres": (
        demand.passenger_kilometres,
        {
            "airports": [
                make_airport(1, "AMS", None, latitude=0.0, longitude=0.0),
                make_airport(2, "MAD", None, latitude=90.0, longitude=0.0),
                make_airport(3, "MAD", None, latitude=0.0, longitude=0.0),
            ],
            "flights": [make_flight("f"), make_flight("g", destination_airport=None)],
            "flight_bookings": [
                *BOOKING_HISTORY_TABLES["flight_bookings"],
                make_booking("A", "g"),
            ],
        },
        [("KL", MAY, 2, 1, 6371 * pi / 2)],
    ),
    "codeshare_passengers": (
        demand.codeshare_passengers,
        {
            "booking_events": [
                make_message(
                    "2025-01-01",
                    [{"uci": uci}],
                    [make_product(marketingAirline=airline) for airline in airlines],
                )
                for uci, airlines in [
                    ("A", ["KL", "DL", None]),
                    ("B", ["KL"]),
                    ("C", [None]),
                ]
            ]
        },
        [("KL", "DL", 1, 0.5), ("KL", "KL", 1, 0.5)],
    ),
    "latest_booking_status": (
        history.latest_booking_status,
        BOOKING_HISTORY_TABLES,
        [
            ("A", "f", "CONFIRMED", at("2024-04-24 10:00"), True),
            ("B", "f", "CANCELLED", at("2024-04-24 10:00:01"), False),
            ("C", "f", "ONREQUEST", None, False),
            ("D", "f", None, at("2024-04-01"), False),
            ("T", "f", "CANCELLED", at("2024-04-01"), False),
        ],
    ),
    "booking_status_periods": (
        history.booking_status_periods,
        BOOKING_HISTORY_TABLES,
        [
            ("A", "f", "WAITINGLIST", at("2024-04-01"), at("2024-04-24 10:00")),
            ("A", "f", "CONFIRMED", at("2024-04-24 10:00"), None),
            ("B", "f", "CONFIRMED", at("2024-04-01"), at("2024-04-24 10:00:01")),
            ("B", "f", "CANCELLED", at("2024-04-24 10:00:01"), None),
            ("T", "f", "CANCELLED", at("2024-04-01"), None),
        ],
    ),
    "status_transitions": (
        history.status_transitions,
        BOOKING_HISTORY_TABLES,
        [
            ("WAITINGLIST", "WAITINGLIST", 1, 24.0, 0.5),
            ("WAITINGLIST", "CONFIRMED", 1, 22 * 24 + 10.0, 0.5),
            ("CONFIRMED", "CANCELLED", 1, 23 * 24 + 10 + 1 / 3600, 1.0),
        ],
    ),
    "passenger_history": (
        history.passenger_history,
        {
            "booking_events": [
                make_message(f"2025-01-0{day}", [{"uci": uci, "age": age}], [])
                for uci in ("A", None)
                for day, age in [(1, 30), (1, 29), (2, 30), (3, None)]
            ]
        },
        [
            ("A", 1, 30, None, None, at("2025-01-01"), at("2025-01-03")),
            ("A", 2, None, None, None, at("2025-01-03"), None),
        ],
    ),
    "ambiguous_latest_status": (
        quality.ambiguous_latest_status,
        BOOKING_HISTORY_TABLES,
        [("T", "f", at("2024-04-01"), ["CANCELLED", "CONFIRMED"], True)],
    ),
    "orphan_bookings": (
        quality.orphan_bookings,
        {
            "flights": [make_flight("f")],
            "passengers": [passenger("A"), passenger(None)],
            "flight_bookings": [
                make_booking("A", "f"),
                *tied("A", "F"),
                make_booking(None, "f", time=None),
            ],
        },
        [
            ("A", "F", False, True, 2, at("2024-04-01")),
            (None, "f", True, False, 1, None),
        ],
    ),
    "report_reconciliation": (
        quality.report_reconciliation,
        {
            "flights": [
                make_flight("f"),
                make_flight("foreign", operating_airline=None),
                make_flight("unplaced", origin_country=None),
            ],
            "passengers": [passenger("A")],
            "flight_bookings": [
                *[
                    make_booking("A", flight_id)
                    for flight_id in ("f", "foreign", "unplaced", "unknown")
                ],
                *[
                    make_booking("B", "f"),
                    make_booking("C", "f", "Confirmed "),
                    *tied("T", "f"),
                ],
            ],
        },
        [
            (outcome, 1)
            for outcome in "counted other_market origin_unknown flight_missing passenger_missing "
            "status_misspelt not_confirmed".split()
        ],
    ),
    "unmatched_airports": (
        quality.unmatched_airports,
        {
            "airports": [
                make_airport(1, "AMS", "Netherlands", utc_offset=0.0),
                *[make_airport(airport_id, "MAD", None) for airport_id in (2, 3)],
                make_airport(4, "LIM", "Peru"),
            ],
            "flights": [
                make_flight(str(code), destination_airport=code)
                for code in ("MAD", "LIM", "ams", None)
            ],
            "flight_bookings": tied("A", "MAD"),
        },
        [
            ("destination", "MAD", "ambiguous", 1, 2),
            ("destination", "LIM", "incomplete", 1, 0),
            ("destination", "ams", "unknown", 1, 0),
            ("destination", None, "no_code", 1, 0),
        ],
    ),
    "validate_booking_events": (
        quality.validate_booking_events,
        {
            "booking_events": [
                make_message(
                    "2025-01-01",
                    [{"uci": "A", "passengerType": "ADT"}],
                    [make_product()],
                ),
                make_message(
                    "2025-01-01",
                    [{"uci": ""}],
                    [make_product(arrivalDate="2025-04-25T09:30:00Z")],
                ),
                make_message(
                    "2025-01-01", None, [make_product("Confirmed", to="MAD ")]
                ),
                make_message("2025-01-01", [], None)
                | {"event_time": "2025-02-30T00:00:00.000Z"},
            ]
        },
        [
            (rule, 2 if rule == "no_passengers" else 1, 4)
            for rule in "event_time no_passengers no_products uci passenger_type booking_status "
            "airport_code flight_times".split()
        ],
    ),
    "airport_edition_changes": (
        airports.airport_edition_changes,
        {
            "airports": [
                make_airport(1, "AMS", None),
                make_airport(2, "MAD", "Spain"),
                make_airport(3, "OSL", None),
            ],
            "airport_lines": [
                {"body": body}
                for body in (
                    "1,Renamed,,,AMS",
                    "9,,,Spain,MAD",
                    "2,,,Castile,MAD",
                    "5,,,Peru,LIM",
                )
            ],
            "flights": [make_flight("f")],
        },
        [
            ("MAD", "changed", ["country"], 1),
            ("LIM", "added", ["country"], 0),
            ("OSL", "removed", [], 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, since a single case would leave most cores idle."""

    def run_job(job, tables, export_dir):
        return job(spark, write_export(export_dir, **tables)).collect()

    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_job, job, tables, tmp_path_factory.mktemp(name))
        for name, (job, tables, _) in CASES.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][2])
