from tests.builders import (
    append,
    make_booking,
    make_flight,
    passenger,
    overwrite_tables,
)
from tests.support import collect_sorted
from travel_mart.plans.running_totals import refresh_totals
from travel_mart.plans.trips import HOME_MARKET


def collect_totals(warehouse):
    totals = refresh_totals(warehouse, HOME_MARKET)
    return collect_sorted(
        totals.select("destination_country", "number_of_passengers", "total_age")
    )


def test_totals_reflect_booking_flight_and_passenger_changes(warehouse):
    overwrite_tables(
        warehouse,
        flights=[
            make_flight("moved"),
            make_flight("kept", "Italy"),
            make_flight("emptied", "Chad"),
        ],
        passengers=[passenger("A", 30), passenger("B", 40), passenger("C", 50)],
        flight_bookings=[
            *[
                make_booking("A", "moved"),
                make_booking("B", "kept"),
                make_booking("C", "emptied"),
            ],
            *[make_booking("late", "kept"), make_booking("C", "late")],
        ],
    )
    assert collect_totals(warehouse) == [
        ("Chad", 1, 50),
        ("Italy", 1, 40),
        ("Spain", 1, 30),
    ]

    append(
        warehouse,
        flights=[make_flight("moved", "Peru"), make_flight("late", "Peru")],
        passengers=[passenger("B", 41), passenger("late", 7)],
        flight_bookings=[make_booking("C", "emptied", "CANCELLED", "2024-04-02")],
    )
    assert collect_totals(warehouse) == [("Italy", 2, 48), ("Peru", 2, 80)]

    warehouse.table("flights").restore(1)
    assert collect_totals(warehouse) == [("Italy", 2, 48), ("Spain", 1, 30)]
