"""Test that sort and aggregation tasks stay near the target row count regardless of history size."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.builders import at, make_booking, make_flight, passenger, write_export
from tests.support import assert_matches_sql, collect_sorted
from travel_mart import Warehouse
from travel_mart.operators import skew
from travel_mart.plans import (
    housekeeping,
    housekeeping_sql,
    journeys,
    journeys_sql,
    reports,
    reports_sql,
)
from travel_mart.plans.trips import travellers, trips

TASK_ROWS = 200
JOIN_SETTINGS = {
    "broadcast": {},
    "shuffled": {skew.BROADCAST_BYTES: "1"},
    "skewed": {skew.BROADCAST_BYTES: "1", skew.HOT_KEY_ROWS: "100"},
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Export synthetic bookings: 600 passengers on two overlapping flights each, and one on every flight."""
    flights = [
        make_flight(
            f"f{n}",
            f"country {n % 7}",
            departure_ts=at(f"2024-{6 + (n > 550):02}-{1 + n // 2 % 28:02} 10:00"),
            arrival_ts=at(f"2024-{6 + (n > 550):02}-{1 + n // 2 % 28:02} 12:00"),
        )
        for n in range(600)
    ]
    bookings = [
        make_booking(f"p{n}", f"f{flight_index}", status, event_time)
        for n in range(600)
        for flight_index in (n, n ^ 1)
        for status, event_time in (("WAITINGLIST", None), ("CONFIRMED", "2024-04-01"))
    ]
    bookings += [make_booking("frequent", f"f{n}") for n in range(600)]
    bookings += [make_booking(uci, "f0") for uci in ["frequent"] * 120 + [None] * 2]
    passengers = [passenger(f"p{n}", n % 90) for n in range(590)] + [
        passenger("frequent")
    ]
    folder = tmp_path_factory.mktemp("long_history")
    return write_export(
        folder, flights=flights, flight_bookings=bookings, passengers=passengers
    )


@pytest.fixture(params=JOIN_SETTINGS)
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.travel_mart.taskRows", TASK_ROWS)
    for name, value in JOIN_SETTINGS[request.param].items():
        session.conf.set(name, value)
    return session


def max_partition_size(df, partition_fn=spark_partition_id):
    return max(size for _, size in df.groupBy(partition_fn()).count().collect())


def test_archiving_selects_superseded_rows_with_bounded_partition_size(session, export):
    warehouse = Warehouse.at(session, export)
    result_df = housekeeping.archive_flown_history(session, warehouse, "2024-07-01")

    assert_matches_sql(result_df, housekeeping_sql.HISTORY_AND_ARCHIVE, export)
    if session.conf.get(skew.HOT_KEY_ROWS, None) is None:
        assert (
            max_partition_size(warehouse.read("archived_bookings"), input_file_name)
            <= TASK_ROWS
        )


@pytest.mark.parametrize("session", ["skewed"], indirect=True)
def test_repartition_by_keys_distributes_exact_duplicates(session):
    df = session.range(2000, numPartitions=20).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    repartitioned_df = skew.repartition_by_keys(df, ["key"], sized_by=df)

    assert collect_sorted(repartitioned_df) == collect_sorted(df)
    assert max_partition_size(repartitioned_df) <= 2 * TASK_ROWS


@pytest.mark.parametrize("session", ["broadcast"], indirect=True)
def test_key_exceeding_task_size_is_hot_even_with_few_shuffle_partitions(session):
    df = session.range(1_000_000).selectExpr("if(id < 100000, -1, id) AS key")
    assert collect_sorted(
        df.filter(skew.hot_key_predicate(df, ["key"])).distinct()
    ) == [(-1,)]


def test_double_booking_legs_have_bounded_partition_size(session, export):
    warehouse = Warehouse.at(session, export)
    legs_df = trips(warehouse.read("flight_bookings"), warehouse.read("flights"))

    assert max_partition_size(legs_df) <= TASK_ROWS
    overlaps_df = journeys.double_bookings(session, export)
    assert assert_matches_sql(overlaps_df, journeys_sql.OVERLAPPING_LEGS, export) > 600


@pytest.mark.parametrize("session", ["skewed"], indirect=True)
def test_journeys_have_bounded_partition_size_for_regular_and_hot_keys(session, export):
    journeys_df = journeys.passenger_journeys(session, export)

    assert (
        assert_matches_sql(journeys_df, journeys_sql.PASSENGER_JOURNEYS, export) == 1800
    )
    assert max_partition_size(journeys_df) <= 2 * TASK_ROWS


def test_all_markets_report_counts_travellers_with_bounded_partition_size(
    session, export, monkeypatch
):
    captured_dfs = []

    def travellers_spy(*args, **kwargs):
        captured_dfs.append(travellers(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(reports, "travellers", travellers_spy)
    assert_matches_sql(
        reports.report_all_markets(session, export), reports_sql.ALL_MARKETS, export
    )
    (travellers_df,) = captured_dfs
    assert max_partition_size(travellers_df) <= TASK_ROWS
