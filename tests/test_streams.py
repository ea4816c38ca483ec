"""Tests for streaming jobs across multiple micro-batches, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.awkward import build_edge_case_tables
from tests.builders import (
    make_airport,
    append,
    make_booking,
    write_inbox_file,
    make_flight,
    write_landing_files,
    make_booking_line,
    make_message,
    passenger,
    make_product,
    overwrite_tables,
)
from tests.stated import REFERENCE_SQL
from tests.support import assert_matches_sql, read_csv, collect_sorted, stopped_at
from travel_mart.plans import loads, upkeep
from travel_mart.plans.trips import HOME_MARKET, Market
from travel_mart.streaming import ingest, reports, runs
from travel_mart.streaming.history import follow_history
from travel_mart.streaming.runner import TriggerConfig

AIRPORTS = [
    make_airport(1, "AMS", "Netherlands"),
    make_airport(2, "MAD", "Spain"),
    make_airport(3, "LIM", "Peru"),
]
A = [{"uci": "A"}]
B = [{"uci": "B"}]
C = [{"uci": "C"}]


@pytest.mark.parametrize(
    ("job", "source", "last_written"),
    [
        (ingest.stream_dedupe_bookings, "booking_events", "feed_bookings"),
        (ingest.stream_latest_status, "booking_events", "feed_statuses"),
        (ingest.stream_upsert_passengers, "booking_events", "passengers"),
        (ingest.stream_late_events, "booking_events", "feed_delays"),
        (reports.stream_top_country, "booking_events", "top_country_per_day"),
        (
            reports.stream_daily_country_counts,
            "flight_bookings",
            "daily_country_counts",
        ),
        (reports.stream_season_report, "flight_bookings", "season_report_totals"),
        (runs.stream_warehouse_run, "booking_events", "newest_sent_passengers"),
        (runs.stream_warehouse_run, "booking_events", "report_totals"),
    ],
)
def test_result_is_independent_of_batching_and_retries(
    spark, warehouse, awkward, job, source, last_written
):
    tables = build_edge_case_tables()
    rows = tables[source][::-1]
    single_file_trigger = TriggerConfig(max_files=1)
    write_landing_files(warehouse, **{**tables, source: rows[0::3]})
    job(spark, warehouse)

    for start in (1, 2):
        write_landing_files(warehouse, **{source: rows[start::3]})
    with stopped_at(f"{last_written}/versions"):
        job(spark, warehouse, pace=single_file_trigger)

    assert_matches_sql(
        job(spark, warehouse, pace=single_file_trigger), REFERENCE_SQL[job], awkward
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_dedupe_bookings,
        ingest.stream_late_events,
        reports.stream_top_country,
    ],
)
def test_stream_starts_with_empty_source(spark, warehouse, job):
    write_landing_files(warehouse, airports=AIRPORTS)
    assert job(spark, warehouse).isEmpty()

    write_landing_files(
        warehouse, booking_events=[make_message("2025-01-01", A, [make_product()])]
    )
    assert job(spark, warehouse).count() == 1


def test_stream_with_interval_trigger_runs_until_stopped(spark, warehouse):
    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while warehouse.table("feed_delays").number < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    write_landing_files(warehouse, booking_events=[make_message("2025-01-01", A, [])])
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="200 milliseconds")
        future = pool.submit(ingest.stream_late_events, spark, warehouse, pace=trigger)
        try:
            wait_for_version(1)
            write_landing_files(
                warehouse, booking_events=[make_message("2025-01-02", A, [])]
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 2


def test_batch_replay_does_not_duplicate_late_messages(spark, warehouse):
    on_time = make_message("2025-01-01", A, [], received="2025-01-02")
    late = make_message("2025-01-01", B, [], received="2025-01-02 00:00:01")
    write_landing_files(
        warehouse, booking_events=[on_time, late, {**on_time, "event_time": "unknown"}]
    )
    with stopped_at("feed_delays/versions"):
        ingest.stream_late_events(spark, warehouse)

    daily_delays = ingest.stream_late_events(spark, warehouse)
    assert collect_sorted(daily_delays) == [(date(2025, 1, 2), 3, 1, 1, 86_401.0)]
    assert warehouse.read("late_messages").count() == 2


def test_files_are_loaded_and_quarantined_exactly_once_after_failure(
    spark, warehouse, tmp_path
):
    # "not json" is a synthetic malformed record.
    inbox = tmp_path / "inbox"
    valid_line = make_booking_line("2025-01-08T10:00:00.000Z", A, [make_product()])
    write_inbox_file(inbox, "1.json", valid_line, valid_line, "not json")
    with stopped_at("stream_quarantine/versions"):
        ingest.stream_load_bookings(spark, warehouse, inbox)

    write_inbox_file(
        inbox, "2.json", valid_line, make_booking_line(None, B, [make_product()])
    )
    inserted_df = ingest.stream_load_bookings(spark, warehouse, inbox)

    assert ("B", None) in collect_sorted(inserted_df.select("uci", "event_ts"))
    assert ingest.stream_load_bookings(spark, warehouse, inbox).isEmpty()
    assert collect_sorted(warehouse.read("flight_bookings").select("uci")) == [
        ("A",),
        ("B",),
    ]
    assert collect_sorted(warehouse.read("stream_quarantine")) == [
        ("1.json", "malformed", "not json")
    ]


def test_cancellation_updates_top_country_for_earlier_day(spark, warehouse):
    spain = [make_product()]
    peru = [make_product(to="LIM")]
    booked = [
        make_message("2025-01-01", A + B, spain),
        make_message("2025-01-01", C, peru),
    ]
    write_landing_files(warehouse, airports=AIRPORTS, booking_events=booked)
    assert collect_sorted(reports.stream_top_country(spark, warehouse)) == [
        (date(2025, 1, 1), "Spain", 2)
    ]

    write_landing_files(
        warehouse,
        booking_events=[make_message("2025-01-05", A + B, [make_product("CANCELLED")])],
    )
    assert collect_sorted(reports.stream_top_country(spark, warehouse)) == [
        (date(2025, 1, 1), "Peru", 1)
    ]


def test_live_report_reflects_new_loads_and_drops_empty_groups(spark, warehouse):
    write_landing_files(
        warehouse,
        flights=[make_flight("f"), make_flight("g", "Peru")],
        passengers=[passenger("A")],
    )
    published = []
    for batch in (
        [make_booking("A", "f"), make_booking("A", "g")],
        [make_booking("A", "f", "CANCELLED")],
    ):
        overwrite_tables(warehouse, staged_bookings=batch)
        loads.load_flight_bookings(spark, warehouse)
        reports.stream_season_report(spark, warehouse)
        _, *rows = read_csv(warehouse.report_file(reports.LIVE_SEASON_REPORT))
        published.append([row[0] for row in rows])

    assert published == [["Peru", "Spain"], ["Peru"]]


def test_closed_day_is_emitted_once_and_never_updated(spark, warehouse):
    def process_messages(*messages):
        write_landing_files(warehouse, booking_events=messages)
        counts = reports.stream_closed_day_counts(spark, warehouse)
        return {row.event_day.day: row.status_events for row in counts.collect()}

    write_landing_files(warehouse, airports=AIRPORTS)
    booked = make_message("2025-01-01 23:00", A, [make_product()])
    legs = [make_product()]
    future_dated = make_message("2031-01-01", C, legs, received="2025-01-01")
    assert process_messages(booked, booked, future_dated) == {}

    within_grace = make_message(
        "2025-01-01 08:00", B, legs, received="2025-01-02 23:00"
    )
    assert process_messages(
        booked, within_grace, make_message("2025-01-04", A, legs)
    ) == {1: 2}

    too_late = make_message("2025-01-01 09:00", C, legs, received="2025-01-05")
    behind_watermark = make_message("2025-01-01 10:00", C, legs)
    assert process_messages(
        too_late, behind_watermark, make_message("2025-01-09", A, legs)
    ) == {1: 2, 4: 1}


def test_early_message_is_counted_and_any_message_advances_watermark(spark, warehouse):
    early = make_message(
        "2025-01-02 00:30", A, [make_product()], received="2025-01-01 23:00"
    )
    at_cutoff = make_message("2025-01-02", B, [make_product()], received="2025-01-04")
    unrelated = {**make_message("2025-02-09", C, []), "event_time": None}
    write_landing_files(
        warehouse, airports=AIRPORTS, booking_events=[early, at_cutoff, unrelated]
    )
    counts = reports.stream_closed_day_counts(spark, warehouse)
    assert collect_sorted(counts) == [(date(2025, 1, 2), "Spain", 1, 1, 0)]


def test_stream_state_is_isolated_per_market(spark, warehouse):
    legs = [make_product(), make_product(to="LIM", operatingAirline="AF")]
    write_landing_files(
        warehouse,
        airports=AIRPORTS,
        booking_events=[make_message("2025-01-01", A, legs)],
    )
    other_market = Market("Netherlands", "AF")
    for market, country in [
        (HOME_MARKET, "Spain"),
        (other_market, "Peru"),
        (HOME_MARKET, "Spain"),
    ]:
        top_country_df = reports.stream_top_country(spark, warehouse, market)
        assert collect_sorted(top_country_df) == [(date(2025, 1, 1), country, 1)]


@pytest.mark.parametrize(
    ("job", "measure"),
    [
        (reports.stream_season_report, "number_of_passengers"),
        (reports.stream_daily_country_counts, "status_events"),
    ],
)
def test_history_stream_counts_committed_rows_with_late_arriving_dimensions(
    spark, warehouse, job, measure
):
    def count_by_country():
        return dict(
            job(spark, warehouse).select("destination_country", measure).collect()
        )

    rows = [
        make_booking("A", "f"),
        make_booking("A", "late"),
        make_booking("late", "f"),
    ]
    overwrite_tables(
        warehouse,
        flights=[make_flight("f")],
        passengers=[passenger("A")],
        flight_bookings=rows[:1],
    )
    append(warehouse, flight_bookings=rows[1:])
    job(spark, warehouse)

    with stopped_at("flight_bookings/versions"):
        append(warehouse, flight_bookings=[make_booking("late", "late")])
    append(
        warehouse, flights=[make_flight("late", "Peru")], passengers=[passenger("late")]
    )
    assert count_by_country() == {"Spain": 2, "Peru": 1}

    upkeep.restore_version(spark, warehouse, "flight_bookings", 1)
    assert count_by_country() == {"Spain": 1}


def test_repartitioning_history_does_not_reprocess_rows(spark, warehouse):
    processed_ucis = []

    def process_batch(batch_df, _):
        processed_ucis.extend(row.uci for row in batch_df.collect())
        return batch_df.limit(0)

    write_landing_files(warehouse, flight_bookings=[make_booking("A", "f")])
    follow_history(warehouse, "daily_counts", [], process_batch, TriggerConfig())
    append(warehouse, flight_bookings=[make_booking("B", "f")])
    loads.partition_bookings_by_day(spark, warehouse)
    follow_history(warehouse, "daily_counts", [], process_batch, TriggerConfig())
    assert processed_ucis == ["A", "B"]
