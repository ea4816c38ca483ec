from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_airport,
    append,
    at,
    make_booking,
    write_inbox_file,
    make_flight,
    make_booking_line,
    passenger,
    overwrite_tables,
)
from tests.support import sort_rows, get_query_plan, collect_sorted, stopped_at
from travel_mart.operators.skew import BROADCAST_BYTES
from travel_mart.plans import airports, housekeeping, incremental, loads, upkeep
from travel_mart.plans.trips import Period, trips
from travel_mart.session import preferring
from travel_mart.sources.table import MAX_PARTS

AIRPORTS = [
    make_airport(1, "AMS", "Netherlands", utc_offset=1.0),
    make_airport(2, "MAD", "Spain"),
    make_airport(3, "MAD", "Second Spain"),
    make_airport(4, "OSL", "Norway"),
]


def test_booking_load_is_idempotent_sorted_and_leaves_other_partitions_untouched(
    spark, warehouse
):
    existing_rows = [
        make_booking("A", "f", time="2024-01-01"),
        make_booking(None, "f", None, time=None),
    ]
    new_rows = [
        make_booking("B", "f", time=f"2024-01-02 {hour:02}:00")
        for hour in (23, 0, 7, 3)
    ]
    overwrite_tables(
        warehouse,
        flight_bookings=existing_rows * 2,
        staged_bookings=existing_rows + new_rows,
    )
    old_files = set(warehouse.read("flight_bookings").inputFiles())

    loads.load_flight_bookings(spark, warehouse)
    overwrite_tables(warehouse, staged_bookings=existing_rows + new_rows)
    history_df = loads.load_flight_bookings(spark, warehouse)

    assert history_df.count() == 8
    (new_file,) = set(history_df.inputFiles()) ^ old_files
    assert Path(new_file).parent.name == "event_day=2024-01-02"
    timestamps = pq.read_table(new_file)["event_ts"].to_pylist()
    assert [ts.hour for ts in timestamps] == [0, 3, 7, 23]


def test_period_filter_prunes_earlier_partitions(warehouse):
    overwrite_tables(
        warehouse, flight_bookings=[make_booking("A", "f")], flights=[make_flight("f")]
    )
    period = Period.of("2024-03-01", "2024-09-30")
    plan = get_query_plan(
        trips(warehouse.read("flight_bookings"), warehouse.read("flights"), period)
    )
    assert any(
        "PartitionFilters" in line and "2024-03-01" in line
        for line in plan.splitlines()
    )


def test_oversized_day_partition_is_split_across_files(spark, warehouse):
    same_timestamp_df = spark.range(4000, numPartitions=4).selectExpr(
        "md5(string(id)) AS uci", "TIMESTAMP_NTZ '2024-09-30' AS event_ts"
    )
    with preferring(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        warehouse.table("flight_bookings").replace(same_timestamp_df)
    assert len(warehouse.read("flight_bookings").inputFiles()) == 4


def test_compaction_preserves_rows_and_skips_large_existing_part(spark, warehouse):
    overwrite_tables(
        warehouse, flight_bookings=[make_booking(f"{n**5:x}", "f") for n in range(5000)]
    )
    old_files = set(warehouse.read("flight_bookings").inputFiles())
    history_table = warehouse.table("flight_bookings")
    batch_df = history_table.read().filter("uci = '0'")
    for _ in range(MAX_PARTS):
        history_table.append(batch_df)

    upkeep.compact_table(spark, warehouse, "flight_bookings")
    compacted_df = warehouse.read("flight_bookings")
    assert compacted_df.count() == 5000 + MAX_PARTS
    assert len(set(compacted_df.inputFiles()) ^ old_files) == 1


def test_batch_without_new_passenger_field_merges_after_schema_evolution(
    spark, warehouse, tmp_path
):
    overwrite_tables(warehouse, passengers=[passenger("A")])
    passengers_with_tier = [{"uci": uci, "loyaltyTier": "GOLD"} for uci in "BC"]
    write_inbox_file(
        tmp_path / "inbox",
        "day.json",
        make_booking_line(None, passengers_with_tier, []),
    )
    loads.load_passengers_new_field(spark, warehouse, tmp_path / "inbox")

    overwrite_tables(warehouse, staged_passengers=[passenger("C"), passenger("D")])
    merged_df = loads.load_passengers(spark, warehouse).select("uci", "loyalty_tier")
    assert collect_sorted(merged_df) == [
        ("A", None),
        ("B", "GOLD"),
        ("C", None),
        ("D", None),
    ]


def test_load_stays_rolled_back_until_its_version_is_restored(spark, warehouse):
    overwrite_tables(
        warehouse,
        passengers=[passenger("A", 30)],
        staged_passengers=[passenger("A", 31)],
    )
    diff_df = loads.passenger_load_rollback(spark, warehouse)

    assert collect_sorted(diff_df.select("table_version", "age")) == [(1, 30), (2, 31)]
    assert collect_sorted(loads.load_passengers(spark, warehouse).select("age")) == [
        (30,)
    ]
    versions_df = upkeep.list_versions(spark, warehouse, "passengers").drop("made_at")
    assert collect_sorted(versions_df) == [
        (1, "replace"),
        (2, "append"),
        (3, "restore"),
    ]

    upkeep.restore_version(spark, warehouse, "passengers", 2)
    assert collect_sorted(warehouse.read("passengers").select("age")) == [(31,)]
    with pytest.raises(ValueError, match="no version 9"):
        upkeep.restore_version(spark, warehouse, "passengers", 9)


def test_imported_history_is_partitioned_by_day(spark, warehouse):
    source_sql = """SELECT '2024-03-10 02:30:00' AS EVENT_TS, 7 AS uci, 'f' AS flight_id,
        NULL AS booking_status, 'ignored' AS remark"""
    upkeep.import_table(spark, warehouse, "flight_bookings", source_sql)

    history_df = warehouse.read("flight_bookings")
    assert collect_sorted(history_df.drop("event_day")) == [
        ("7", "f", None, at("2024-03-10 02:30"))
    ]
    assert "event_day=2024-03-10" in history_df.inputFiles()[0]


def test_airport_refresh_is_idempotent(spark, warehouse):
    overwrite_tables(
        warehouse,
        airports=AIRPORTS,
        flights=[make_flight("current"), make_flight("outdated", "Castile")],
    )

    assert airports.refresh_flight_airports(spark, warehouse).count() == 1
    assert airports.refresh_flight_airports(spark, warehouse).count() == 0
    assert (
        collect_sorted(warehouse.read("flights").select("destination_country"))
        == [("Spain",)] * 2
    )


def test_incremental_refresh_updates_counts_without_rescanning_history(
    spark, warehouse
):
    late_and_new_rows = [
        make_booking("A", "f", "CANCELLED", "2024-03-01"),
        make_booking("A", "g"),
    ]
    overwrite_tables(
        warehouse,
        airports=AIRPORTS,
        flights=[make_flight("f")],
        flight_bookings=[make_booking("A", "f"), make_booking("B", "g")],
        staged_flights=[make_flight("g", destination_airport="OSL")],
        staged_bookings=late_and_new_rows,
    )
    refreshed_df = incremental.refresh_report_from_batch(spark, warehouse)
    assert collect_sorted(refreshed_df) == [("Norway", 0, 2), ("Spain", 1, 1)]

    cancellation = make_booking("A", "f", "CANCELLED", "2024-05-01")
    overwrite_tables(warehouse, staged_bookings=[*late_and_new_rows, cancellation])
    # Corrupt the stored history so that any attempt to read it fails.
    for path in Path(warehouse.base.uri).glob(
        "normalized/flight_bookings/data/**/*.parquet"
    ):
        path.write_bytes(b"made-up junk")
    refreshed_df = incremental.refresh_report_from_batch(spark, warehouse)
    assert collect_sorted(refreshed_df) == [("Norway", 2, 2), ("Spain", 1, 0)]


def test_incremental_counts_match_rebuild_after_streaming_append_and_restore(
    spark, warehouse
):
    def refresh_report():
        return collect_sorted(incremental.refresh_report_from_batch(spark, warehouse))

    overwrite_tables(
        warehouse, flights=[make_flight("f")], flight_bookings=[make_booking("A", "f")]
    )
    assert refresh_report() == [("Spain", 1, 1)]
    append(warehouse, flight_bookings=[make_booking("B", "f")])
    assert refresh_report() == [("Spain", 1, 2)]
    upkeep.restore_version(spark, warehouse, "flight_bookings", 1)
    assert refresh_report() == [("Spain", 2, 1)]


def test_rollback_diff_is_exact_when_table_outgrows_broadcast_threshold(
    spark, warehouse
):
    new_rows = [
        {**passenger(f"new{n}"), "crid": Random(n).randbytes(9000).hex()}
        for n in range(9)
    ]
    existing_rows = [passenger(name) for name in ("untouched", "same", "changed", None)]
    batch = [
        passenger("same"),
        passenger("changed", 31),
        passenger(None, 31),
        *new_rows,
    ]
    overwrite_tables(warehouse, passengers=existing_rows, staged_passengers=batch)
    with preferring(spark, {BROADCAST_BYTES: "30000"}):
        diff_df = loads.passenger_load_rollback(spark, warehouse).filter("crid IS NULL")
        assert collect_sorted(diff_df.select("table_version", "uci")) == [
            (version, uci) for version in (1, 2) for uci in ("changed", None)
        ]


def test_archiving_is_idempotent_when_interrupted_or_rerun(spark, warehouse):
    flights = [
        make_flight("flown"),
        make_flight("at the limit", departure_ts=at("2024-07-01")),
    ]
    rows = [
        make_booking(uci, flight["flight_id"])
        for flight in flights
        for uci in ("A", "A", None)
    ]
    overwrite_tables(warehouse, flights=flights, flight_bookings=rows)
    with stopped_at("flight_bookings/versions"):
        housekeeping.archive_flown_history(spark, warehouse, "2024-07-01")
    for _ in range(2):
        all_rows = housekeeping.archive_flown_history(
            spark, warehouse, "2024-07-01"
        ).collect()
        archived_rows = [row[1:3] for row in all_rows if row.stored_in == "archive"]
        assert len(all_rows) == 6 and sort_rows(archived_rows) == [
            ("A", "flown"),
            (None, "flown"),
        ]
