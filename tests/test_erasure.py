from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    at,
    make_booking,
    make_flight,
    passenger,
    overwrite_tables,
    write_table,
)
from tests.support import collect_sorted, stopped_at
from travel_mart.plans.housekeeping import erase_lapsed_passengers

RETAINED_FROM = "2024-01-01"
LONG_AGO = "2023-03-01"


def read_stored_ucis(warehouse, table_name):
    files = Path(warehouse.table(table_name).folder.uri).rglob("*.parquet")
    return {
        uci for file in files for uci in pq.ParquetFile(file).read()["uci"].to_pylist()
    }


def test_interrupted_erasure_completes_on_retry_and_retains_active_passengers(
    spark, warehouse
):
    retained_ucis = {"flies later", "at midnight", "untimed", "waiting", "staged"}
    overwrite_tables(
        warehouse,
        flights=[make_flight("F")],
        passengers=map(passenger, [*retained_ucis, "lapsed"]),
        flight_bookings=[
            *[
                make_booking(uci, "gone", time=LONG_AGO)
                for uci in ("lapsed", "waiting", "staged", None)
            ],
            *[make_booking(uci, "gone", time=None) for uci in ("lapsed", "untimed")],
            make_booking("flies later", "F", "CANCELLED", LONG_AGO),
            make_booking("at midnight", "gone", time=RETAINED_FROM),
        ],
        staged_passengers=[passenger("waiting")],
    )
    overwrite_tables(warehouse, staged_passengers=[passenger("staged")])
    with stopped_at("flight_bookings/versions"):
        erase_lapsed_passengers(spark, warehouse, RETAINED_FROM)

    erased_df = erase_lapsed_passengers(spark, warehouse, RETAINED_FROM)
    assert collect_sorted(erased_df) == [("lapsed", at(LONG_AGO), False, 2)]
    assert read_stored_ucis(warehouse, "passengers") == retained_ucis
    assert read_stored_ucis(warehouse, "flight_bookings") == {*retained_ucis, None}
    assert erase_lapsed_passengers(spark, warehouse, RETAINED_FROM).isEmpty()


def test_orphaned_directories_are_logged_but_not_deleted(spark, warehouse, caplog):
    passengers = [passenger("A")]
    bookings = [make_booking("A", "F", time=LONG_AGO)]
    overwrite_tables(
        warehouse, flights=[], passengers=passengers, flight_bookings=bookings
    )
    orphan_file = Path(
        warehouse.table("passengers").folder.uri, "data", "part=earlier", "0.parquet"
    )
    write_table(orphan_file, "passengers", passengers)
    erased_df = erase_lapsed_passengers(spark, warehouse, RETAINED_FROM)
    assert collect_sorted(erased_df) == [("A", at(LONG_AGO), True, 1)]
    assert warehouse.read("passengers").isEmpty()
    assert orphan_file.exists() and "1 unused folders" in caplog.text
