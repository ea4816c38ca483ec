"""Test the reports' business rules on datasets small enough to verify by hand."""

import pytest

from tests.builders import (
    make_airport,
    at,
    make_booking,
    make_flight,
    passenger,
    write_export,
)
from tests.support import get_query_plan, read_csv, collect_sorted, list_visible_files
from travel_mart import Warehouse, cli
from travel_mart.plans import quality, reports
from travel_mart.plans.trips import Market

# Case name -> (flight overrides, [(status, event time)]). The name is also the destination country.
CASES = {
    "repeated": ({}, [("CONFIRMED", "2024-04-01")] * 2 + [("CONFIRMED", "2024-04-02")]),
    "cancelled": ({}, [("CONFIRMED", "2024-04-01"), ("CANCELLED", "2024-10-02")]),
    "rebooked": ({}, [("CANCELLED", "2024-02-01"), ("CONFIRMED", "2024-09-30")]),
    "tied": ({}, [("CONFIRMED", "2024-04-01"), ("CANCELLED", "2024-04-01")]),
    "misspelt": ({}, [("Confirmed ", "2024-04-01")]),
    "untimed": ({}, [("CONFIRMED", None)]),
    "late on the end day": ({}, [("CONFIRMED", "2024-09-30 00:00:01")]),
    "other airline": ({"operating_airline": "AF"}, [("CONFIRMED", "2024-04-01")]),
    "other origin": ({"origin_country": "France"}, [("CONFIRMED", "2024-04-01")]),
    "summer time": (
        {"departure_ts": at("2024-08-31 22:30")},
        [("CONFIRMED", "2024-04-01")],
    ),
}
PERIOD = ("2024-03-01", "2024-09-30")
EXPECTED_IN_PERIOD = {"repeated", "rebooked", "summer time"}
EXPECTED_ALL_TIME = EXPECTED_IN_PERIOD | {"untimed", "late on the end day"}


@pytest.fixture
def cases(spark, tmp_path) -> Warehouse:
    export = write_export(
        tmp_path,
        airports=[make_airport(1, "AMS", "Netherlands", tz="Europe/Amsterdam")],
        passengers=[passenger("A")],
        flights=[
            make_flight(name, name, **overrides)
            for name, (overrides, _) in CASES.items()
        ],
        flight_bookings=[
            make_booking("A", name, *event)
            for name, (_, events) in CASES.items()
            for event in events
        ],
    )
    return Warehouse.at(spark, export)


def get_countries_counted_once(report_df) -> set[str]:
    rows = report_df.collect()
    assert {row.number_of_passengers for row in rows} == {1}
    return {row.destination_country for row in rows}


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, EXPECTED_ALL_TIME),
        ({"start": "2024-06-01"}, EXPECTED_ALL_TIME),
        ({"start": "2024-03-01", "end": "2024-09-30"}, EXPECTED_IN_PERIOD),
        ({"market": Market("Netherlands", "AF")}, {"other airline"}),
    ],
)
def test_report_filters_bookings_by_status_period_and_market(
    spark, cases, options, expected
):
    assert (
        get_countries_counted_once(
            reports.report_country_demography(spark, cases, **options)
        )
        == expected
    )


@pytest.mark.parametrize("start", ["2024-02-30", "2024-10-01"])
def test_rejects_invalid_start_date_or_start_after_end(spark, cases, start):
    with pytest.raises(ValueError):
        reports.report_date_range(spark, cases, start, "2024-09-30")


def test_partial_date_range_is_ignored_in_api_and_cli(spark, cases, capsys):
    assert (
        get_countries_counted_once(
            reports.report_date_range(spark, cases, start="2024-11-01")
        )
        == EXPECTED_ALL_TIME
    )
    cli.main(["report-date-range", cases.landing.uri, "--end", "2020-01-01"])
    stdout = capsys.readouterr().out
    assert all(country in stdout for country in EXPECTED_ALL_TIME)


def test_catalog_tables_are_read_in_place_on_every_run(spark, warehouse, tmp_path):
    passengers = [passenger("A"), passenger("B")]
    export = write_export(
        tmp_path / "theirs", flights=[make_flight("f")], passengers=passengers
    )
    spark.sql(f"CREATE DATABASE theirs LOCATION '{export}'")
    for name in ("flights", "passengers"):
        spark.catalog.createTable(
            f"theirs.{name}", f"{export}/{name}.parquet", "parquet"
        )
    spark.sql(
        """CREATE TABLE theirs.statuses (EVENT_TS timestamp, remark string, flight_id string,
        booking_status string, uci string) USING parquet PARTITIONED BY (uci)"""
    )
    table_names = ("theirs.statuses", "theirs.flights", "theirs.passengers")
    counts = []
    for uci in "AB":
        values_sql = f"TIMESTAMP '2024-03-01 00:00:00Z', '', 'f', 'CONFIRMED', '{uci}'"
        spark.sql(f"INSERT INTO theirs.statuses VALUES ({values_sql})")
        reports_df = reports.publish_catalog_reports(
            spark, warehouse, *table_names, *PERIOD
        )
        counts.append([row.number_of_passengers for row in reports_df.collect()])

    assert counts == [[1, 1], [2, 2]]
    assert list_visible_files(tmp_path / "warehouse") == [
        f"{name}.csv" for name in (reports.DEMOGRAPHY_REPORT, reports.SEASON_REPORT)
    ]


def test_planning_report_normalizes_status_includes_full_end_day_and_applies_dst(
    spark, cases
):
    planning_df = reports.publish_planning_report(spark, cases, *PERIOD)
    standard_df = reports.report_country_weekday_season(spark, cases)

    def select_dst_case(report_df):
        return report_df.filter("destination_country = 'summer time'").select(
            "season", "day_of_week"
        )

    assert get_countries_counted_once(planning_df) == EXPECTED_IN_PERIOD | {
        "misspelt",
        "late on the end day",
    }
    assert (
        collect_sorted(select_dst_case(standard_df)),
        collect_sorted(select_dst_case(planning_df)),
    ) == ([("Summer", 7)], [("Autumn", 1)])
    positions = [row[0] for row in read_csv(cases.report_file(reports.PLANNING_REPORT))]
    assert positions == ["row_position", *"12345"]


def test_later_cancellation_does_not_change_as_of_count(spark, cases):
    report_df = reports.report_as_of(spark, cases, *PERIOD).filter(
        "destination_country = 'cancelled'"
    )
    assert collect_sorted(report_df) == [("cancelled", 1, 0)]


def test_published_report_matches_stored_trips_and_reconciliation(spark, awkward):
    warehouse = Warehouse.at(spark, awkward)
    reports.report_country_weekday_season(spark, warehouse)
    header, *rows = read_csv(warehouse.report_file(reports.SEASON_REPORT))
    counts = [int(row[header.index("number_of_passengers")]) for row in rows]
    assert counts == sorted(counts, reverse=True)

    reports.confirmed_trips(spark, warehouse)
    assert spark.table("confirmed_trips").count() == sum(counts)
    assert dict(quality.report_reconciliation(spark, warehouse).collect())[
        "counted"
    ] == sum(counts)


def test_report_pushes_down_flight_filters_and_avoids_sorting(spark, sample):
    plan = get_query_plan(reports.report_by_arrival(spark, sample))

    assert "EqualTo(origin_country,Netherlands), EqualTo(operating_airline,KL)" in plan
    for unwanted in ("Sort", "Window", "Python", "crid", "marketing_airline"):
        assert unwanted not in plan
