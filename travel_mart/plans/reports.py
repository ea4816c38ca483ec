"""Destination reports: passenger counts by destination country, weekday and season.

Rankings and shares use window functions over aggregated totals, which have at most one row per
country, weekday and season.
"""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lag,
    lit,
    rank,
    row_number,
    struct,
    trim,
    upper,
    when,
)

from travel_mart.functions import times
from travel_mart.functions.statuses import CONFIRMED, has_latest_status
from travel_mart.operators.skew import join_lookup
from travel_mart.plans.airports import join_airport_columns
from travel_mart.plans.trips import (
    HOME_MARKET,
    PASSENGER_DETAILS,
    Market,
    Period,
    demography,
    demography_sums,
    probe_hot_keys,
    aggregate_per_booking,
    travellers,
    trips,
    with_passengers,
)
from travel_mart.scratch import materialize
from travel_mart.session import run_concurrently
from travel_mart.sources.report_csv import write_report
from travel_mart.warehouse import BOOKING_KEY, WarehouseLike, Warehouse

COUNTRY = "destination_country"
CALENDAR_GROUPS = (COUNTRY, "day_of_week", "season")

SEASON_REPORT = "passengers_by_country_weekday_season"
DEMOGRAPHY_REPORT = "demography_by_destination_country"
PLANNING_REPORT = "countries_by_season_and_weekday"

Day = date | str | None


class Reports(NamedTuple):
    by_weekday_and_season: DataFrame
    demography: DataFrame


def calendar_columns(local_time: Column) -> list[Column]:
    return [
        times.day_of_week(local_time).alias("day_of_week"),
        times.season(local_time).alias("season"),
    ]


def local_departure() -> Column:
    return times.plus_whole_hours(col("departure_ts"), col("origin_utc_offset"))


def flights_with_calendar(flights: DataFrame, market: Market) -> DataFrame:
    """Return the market's flights with their destination country and local weekday and season."""
    return market.select(flights).select(
        "flight_id", COUNTRY, *calendar_columns(local_departure())
    )


def publish_report(
    warehouse: Warehouse, name: str, totals: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Write and return a report of materialized demography totals, by descending passenger count."""
    report = totals.select(*groups, *demography())
    sort_order = [desc("number_of_passengers"), *map(asc_nulls_last, groups)]
    return write_report(report, sort_order, warehouse.report_file(name))


def publish_reports(
    warehouse: Warehouse, period: Period | None = None, market: Market = HOME_MARKET
) -> Reports:
    """Overwrite the season and demography reports using a single pass over the booking history."""
    return publish_totals(
        warehouse, materialize(_calendar_totals(warehouse, period, market))
    )


def publish_totals(warehouse: Warehouse, totals: DataFrame) -> Reports:
    """Write both reports from materialized totals, rolled up by country for the demography report."""
    measures = [name for name in totals.columns if name not in CALENDAR_GROUPS]
    country_totals = totals.groupBy(COUNTRY).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return Reports(
        *run_concurrently(
            warehouse.spark,
            lambda: publish_report(warehouse, SEASON_REPORT, totals, CALENDAR_GROUPS),
            lambda: publish_report(
                warehouse, DEMOGRAPHY_REPORT, country_totals, [COUNTRY]
            ),
        )
    )


def report_country_weekday_season(
    spark: SparkSession,
    location: WarehouseLike,
    start: Day = None,
    end: Day = None,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Publish confirmed passengers per destination country, local weekday and season of departure.

    If both dates are given, only bookings whose latest event falls between 00:00 on ``start`` and
    00:00 on ``end`` are counted.
    """
    warehouse = Warehouse.at(spark, location)
    totals = materialize(_calendar_totals(warehouse, Period.of(start, end), market))
    return publish_report(warehouse, SEASON_REPORT, totals, CALENDAR_GROUPS)


def report_country_demography(
    spark: SparkSession,
    location: WarehouseLike,
    start: Day = None,
    end: Day = None,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Publish confirmed passengers, adults, children and average age per destination country.

    If both dates are given, only bookings whose latest event falls between 00:00 on ``start`` and
    00:00 on ``end`` are counted.
    """
    warehouse = Warehouse.at(spark, location)
    trip_rows = _country_trips(warehouse, market, Period.of(start, end))
    totals = materialize(_aggregate_demography(warehouse, trip_rows, [COUNTRY]))
    return publish_report(warehouse, DEMOGRAPHY_REPORT, totals, [COUNTRY])


def report_date_range(
    spark: SparkSession,
    location: WarehouseLike,
    start: Day = None,
    end: Day = None,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Publish both reports for a booking period, and return the weekday and season report.

    The period applies only if both dates are given.
    """
    warehouse = Warehouse.at(spark, location)
    return publish_reports(
        warehouse, Period.of(start, end), market
    ).by_weekday_and_season


def publish_catalog_reports(
    spark: SparkSession,
    location: WarehouseLike,
    bookings_table: str,
    flights_table: str,
    passengers_table: str,
    start: Day = None,
    end: Day = None,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Publish both reports from catalog tables, which are read in place by qualified name.

    Only the two report files are written under ``location``. Returns the union of both reports,
    labelled by ``report_name``. The period applies only if both dates are given.
    """
    warehouse = Warehouse.at(spark, location).with_catalog(
        flight_bookings=bookings_table,
        flights=flights_table,
        passengers=passengers_table,
    )
    published = publish_reports(warehouse, Period.of(start, end), market)
    season_report, demography_report = (
        report.select(lit(name).alias("report_name"), "*")
        for name, report in zip(
            ("country_weekday_season", "country_demography"), published
        )
    )
    return season_report.unionByName(demography_report, allowMissingColumns=True)


def publish_planning_report(
    spark: SparkSession,
    location: WarehouseLike,
    start: Day = None,
    end: Day = None,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Publish the planning variant of the season report.

    The weekday uses the origin airport's time zone with daylight saving, the end date is inclusive,
    and statuses are trimmed and uppercased. Rows are sorted by season, weekday and descending
    passenger count. Flights without a known local time are excluded.
    """
    warehouse = Warehouse.at(spark, location)
    flights_with_tz = join_airport_columns(
        market.select(warehouse.read("flights")),
        warehouse.read("airports"),
        "origin",
        "tz",
    )
    local_time = times.to_local_time(col("departure_ts"), col("origin_tz"))
    flights = flights_with_tz.select(
        "flight_id", COUNTRY, *calendar_columns(local_time)
    ).dropna(subset="day_of_week")
    history = warehouse.read("flight_bookings").withColumn(
        "booking_status", upper(trim("booking_status"))
    )
    counts = (
        trips(history, flights, Period.of(start, end, whole_end_day=True))
        .groupBy("season", "day_of_week", COUNTRY)
        .agg(count("*").alias("number_of_passengers"))
    )
    position_window = Window.orderBy(
        "season", "day_of_week", desc("number_of_passengers"), asc_nulls_last(COUNTRY)
    )
    report = materialize(counts).select(
        row_number().over(position_window).alias("row_position"), "*"
    )
    return write_report(
        report, ["row_position"], warehouse.report_file(PLANNING_REPORT)
    )


def report_as_of(
    spark: SparkSession,
    location: WarehouseLike,
    start: date | str,
    end: date | str,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Count confirmed passengers per country as of the period end, and how many are still confirmed.

    Unlike in the other reports, later cancellations do not change ``number_of_passengers``.
    """
    warehouse = Warehouse.at(spark, location)
    period = Period.of(start, end, whole_end_day=True)
    history = period.from_start(warehouse.read("flight_bookings"))
    bookings = aggregate_per_booking(
        history,
        market.select(warehouse.read("flights")).select("flight_id", COUNTRY),
        confirmed_then=has_latest_status(CONFIRMED, among=period.holds()),
        confirmed_now=has_latest_status(CONFIRMED),
    )
    trip_rows = bookings.filter("confirmed_then")
    return (
        with_passengers(
            trip_rows, warehouse.read("passengers"), [COUNTRY, "confirmed_now"], history
        )
        .groupBy(COUNTRY)
        .agg(
            F.sum("trips").alias("number_of_passengers"),
            F.sum(col("trips") * col("confirmed_now").cast("int")).alias(
                "still_confirmed"
            ),
        )
    )


def report_by_arrival(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Count confirmed passengers by arrival weekday and season, in the destination's local time."""
    warehouse = Warehouse.at(spark, location)
    local_arrival = times.plus_whole_hours(
        col("arrival_ts"), col("destination_utc_offset")
    )
    flights = market.select(warehouse.read("flights"))
    trip_rows = trips(
        warehouse.read("flight_bookings"),
        flights.select("flight_id", COUNTRY, *calendar_columns(local_arrival)),
    )
    return _count_passengers(warehouse, trip_rows, CALENDAR_GROUPS)


def report_by_booking_day(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Count confirmed passengers by booking weekday and season, in the origin's local time."""
    warehouse = Warehouse.at(spark, location)
    flights = market.select(warehouse.read("flights"))
    trip_rows = trips(
        warehouse.read("flight_bookings"),
        flights.select("flight_id", COUNTRY, "origin_utc_offset"),
    )
    local_booking_time = times.plus_whole_hours(
        col("event_ts"), col("origin_utc_offset")
    )
    return _count_passengers(
        warehouse,
        trip_rows.select("*", *calendar_columns(local_booking_time)),
        CALENDAR_GROUPS,
    )


def report_all_markets(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Return demography measures by origin country, airline and destination country, with subtotals.

    ``detail_level`` is the number of those columns that a row is grouped by. ``travellers`` is a
    distinct passenger count, so it is not additive across rows.
    """
    warehouse = Warehouse.at(spark, location)
    groups = ["origin_country", "operating_airline", COUNTRY]
    flights = warehouse.read("flights").select("flight_id", *groups)
    history = warehouse.read("flight_bookings")
    hot_keys = probe_hot_keys(history)
    trip_rows = trips(history, flights, hot_keys=hot_keys)
    passenger_trips = travellers(
        trip_rows, warehouse.read("passengers"), groups, sized_by=hot_keys
    )

    # Flag each passenger's first row per subtotal so the distinct count becomes a sum. This avoids
    # expanding every row once per rollup level. A passenger has at most one row per group here.
    levels = range(len(groups) + 1)
    previous_group = lag(struct(*groups)).over(
        Window.partitionBy("uci").orderBy(*groups)
    )
    key_changes = [~col(name).eqNullSafe(col("previous")[name]) for name in groups]
    is_first = list(accumulate(key_changes, or_, initial=col("previous").isNull()))
    first_row_counts = [
        count_if(is_first[level]).alias(f"first_at_{level}") for level in levels
    ]
    by_market = passenger_trips.withColumn("previous", previous_group).groupBy(*groups)
    by_market = by_market.agg(*first_row_counts, *demography_sums())

    totals = by_market.rollup(*groups).agg(
        (len(groups) - bit_count(grouping_id())).alias("detail_level"),
        *[F.sum(name).alias(name) for name in by_market.columns if name not in groups],
    )
    distinct_count = array(*[f"first_at_{level}" for level in levels])[
        col("detail_level")
    ]
    return totals.select(
        "detail_level", *groups, *demography(), distinct_count.alias("travellers")
    )


def top_destination_countries(
    spark: SparkSession,
    location: WarehouseLike,
    limit: int = 10,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Return the top destination countries and their share of passengers with a known destination."""
    warehouse = Warehouse.at(spark, location)
    passenger_count = col("number_of_passengers")
    counts = _count_passengers(warehouse, _country_trips(warehouse, market), [COUNTRY])
    ranked = counts.filter(col(COUNTRY).isNotNull()).select(
        row_number()
        .over(Window.orderBy(passenger_count.desc(), COUNTRY))
        .alias("country_rank"),
        "*",
        (passenger_count / F.sum(passenger_count).over(Window.partitionBy())).alias(
            "passenger_share"
        ),
    )
    return ranked.filter(col("country_rank") <= limit).orderBy("country_rank")


def top_countries_per_season_weekday(
    spark: SparkSession,
    location: WarehouseLike,
    limit: int = 3,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Return the top destination countries per season and weekday. Tied countries share a rank."""
    warehouse = Warehouse.at(spark, location)
    flights = flights_with_calendar(warehouse.read("flights"), market).dropna()
    trip_rows = trips(warehouse.read("flight_bookings"), flights)
    counts = _count_passengers(warehouse, trip_rows, ["season", "day_of_week", COUNTRY])
    rank_window = Window.partitionBy("season", "day_of_week").orderBy(
        desc("number_of_passengers")
    )
    ranked = counts.withColumn("country_rank", rank().over(rank_window))
    return ranked.filter(col("country_rank") <= limit)


def country_age_profile(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Count distinct passengers per destination country and ten-year age band.

    Missing ages and those outside 0 to 119 form the null band.
    """
    warehouse = Warehouse.at(spark, location)
    age = col("age")
    history = warehouse.read("flight_bookings")
    passengers = warehouse.read("passengers")
    age_bands = (
        travellers(
            _country_trips(warehouse, market), passengers, [COUNTRY], sized_by=history
        )
        .groupBy(COUNTRY, when(age.between(0, 119), age - age % 10).alias("age_from"))
        .agg(F.sum("trips").alias("trips"), count("*").alias("travellers"))
    )
    country_total = F.sum("travellers").over(Window.partitionBy(COUNTRY))
    return age_bands.withColumn("traveller_share", col("travellers") / country_total)


def confirmed_trips(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Write one row per confirmed passenger and flight leg, with flight and passenger details.

    These are the rows that both reports count. They are saved as the table ``confirmed_trips`` and
    registered as a SQL view of the same name.
    """
    warehouse = Warehouse.at(spark, location)
    flights = market.select(warehouse.read("flights")).select(
        "flight_id",
        "departure_ts",
        local_departure().alias("local_departure"),
        "destination_airport",
        COUNTRY,
    )
    history = warehouse.read("flight_bookings")
    passengers = warehouse.read("passengers").select(*PASSENGER_DETAILS)
    hot_keys = probe_hot_keys(history)
    trip_rows = trips(history, flights, hot_keys=hot_keys)
    enriched_trips = join_lookup(
        trip_rows, passengers, "uci", "inner", sized_by=hot_keys
    )
    table = warehouse.table("confirmed_trips")
    table.replace(
        enriched_trips.select(
            *BOOKING_KEY, "event_ts", *flights.columns[1:], "passenger_type", "age"
        )
    )
    warehouse.register_views("confirmed_trips")
    return table.read()


def _country_trips(
    warehouse: Warehouse, market: Market, period: Period | None = None
) -> DataFrame:
    flights = market.select(warehouse.read("flights")).select("flight_id", COUNTRY)
    return trips(warehouse.read("flight_bookings"), flights, period)


def _calendar_totals(
    warehouse: Warehouse, period: Period | None, market: Market
) -> DataFrame:
    flights = flights_with_calendar(warehouse.read("flights"), market)
    trip_rows = trips(warehouse.read("flight_bookings"), flights, period)
    return _aggregate_demography(warehouse, trip_rows, CALENDAR_GROUPS)


def _aggregate_demography(
    warehouse: Warehouse, trip_rows: DataFrame, groups: Sequence[str]
) -> DataFrame:
    passenger_trips = with_passengers(trip_rows, warehouse.read("passengers"), groups)
    return passenger_trips.groupBy(*groups).agg(*demography_sums())


def _count_passengers(
    warehouse: Warehouse, trip_rows: DataFrame, groups: Sequence[str]
) -> DataFrame:
    passenger_trips = with_passengers(trip_rows, warehouse.read("passengers"), groups)
    return passenger_trips.groupBy(*groups).agg(
        F.sum("trips").alias("number_of_passengers")
    )
