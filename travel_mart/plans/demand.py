"""Demand metrics per flight, route, airline and country."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    try_divide,
    when,
)

from travel_mart.functions.flights import great_circle_km
from travel_mart.functions.statuses import (
    CANCELLED,
    CONFIRMED,
    ONREQUEST,
    WAITINGLIST,
    has_latest_status,
    has_status,
    latest_first,
)
from travel_mart.functions.times import month_index, truncate_to_month
from travel_mart.operators.picking import least_per_key, nulls_last
from travel_mart.plans.airports import ROLES, join_airport_columns
from travel_mart.plans.records import explode_by_passenger, explode_products
from travel_mart.plans.reports import COUNTRY
from travel_mart.plans.staging import read_feed
from travel_mart.plans.trips import HOME_MARKET, Market, aggregate_per_booking, trips
from travel_mart.warehouse import BOOKING_KEY, WarehouseLike, Warehouse

ROUTE_COLUMNS = ("origin_airport", "destination_airport")
DAYS_BEFORE_DEPARTURE = (180, 90, 60, 30, 14, 7, 1, 0)


def flight_loads(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Count passengers by latest status for each flight, including flights with no bookings."""
    warehouse = Warehouse.at(spark, location)
    flights = warehouse.read("flights")
    bookings = aggregate_per_booking(
        warehouse.read("flight_bookings"),
        flights.select("flight_id"),
        confirmed=has_latest_status(CONFIRMED),
        cancelled=has_latest_status(CANCELLED),
        waiting=has_latest_status(WAITINGLIST) | has_latest_status(ONREQUEST),
    ).withColumn(
        "other_status", ~(col("confirmed") | col("cancelled") | col("waiting"))
    )
    status_cols = ["confirmed", "cancelled", "waiting", "other_status"]
    loads = bookings.groupBy("flight_id").agg(
        *[count_if(name).alias(name) for name in status_cols]
    )
    flight_details = flights.select("flight_id", *ROUTE_COLUMNS, "departure_ts")
    return flight_details.join(loads, "flight_id", "left").fillna(0, status_cols)


def route_monthly_demand(
    spark: SparkSession, location: WarehouseLike, airline: str = HOME_MARKET.airline
) -> DataFrame:
    """Count an airline's flights and passengers per route and month, with year-over-year growth."""
    warehouse = Warehouse.at(spark, location)
    group_cols = [*ROUTE_COLUMNS, "departure_month"]
    flights = (
        warehouse.read("flights")
        .filter(col("operating_airline") == airline)
        .select(
            "flight_id",
            *ROUTE_COLUMNS,
            truncate_to_month(col("departure_ts")).alias("departure_month"),
        )
        .dropna()
    )
    # Count flights and trips in a single aggregation; only trip rows have a non-null uci.
    confirmed_trips = trips(warehouse.read("flight_bookings"), flights).select(
        "uci", *group_cols
    )
    monthly_counts = (
        confirmed_trips.unionByName(flights.drop("flight_id"), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count_if(col("uci").isNull()).alias("flight_count"),
            count("uci").alias("number_of_passengers"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy(
        month_index(col("departure_month"))
    )
    prior_year_window = route_window.rangeBetween(-12, -12)
    return monthly_counts.withColumn(
        "passengers_year_before", F.max("number_of_passengers").over(prior_year_window)
    ).withColumn(
        "growth", try_divide("number_of_passengers", "passengers_year_before") - 1
    )


def cancellation_rates(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Return the confirmed-booking cancellation rate and waitlist conversions per country."""
    warehouse = Warehouse.at(spark, location)
    ever_confirmed = bool_or(has_status(CONFIRMED))
    ever_waitlisted = bool_or(has_status(WAITINGLIST))
    outcomes = {
        "ever_confirmed": ever_confirmed,
        "then_cancelled": ever_confirmed & has_latest_status(CANCELLED),
        "ever_waitlisted": ever_waitlisted,
        "then_confirmed": ever_waitlisted & has_latest_status(CONFIRMED),
    }
    flights = market.select(warehouse.read("flights")).select("flight_id", COUNTRY)
    return (
        aggregate_per_booking(warehouse.read("flight_bookings"), flights, **outcomes)
        .groupBy(COUNTRY)
        .agg(
            count("*").alias("bookings"),
            *[count_if(name).alias(name) for name in outcomes],
        )
        .withColumn("cancellation_rate", try_divide("then_cancelled", "ever_confirmed"))
    )


def booking_curve(
    spark: SparkSession,
    location: WarehouseLike,
    days_before: Sequence[int] = DAYS_BEFORE_DEPARTURE,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Count confirmed passengers per country as of each given number of days before departure.

    All points are computed in one aggregation to avoid duplicating the status history per point.
    """
    warehouse = Warehouse.at(spark, location)
    flights = market.select(warehouse.read("flights")).filter(
        col("departure_ts").isNotNull()
    )
    lead_time = col("departure_ts") - col("event_ts")
    curve_points = {
        str(days): has_latest_status(
            CONFIRMED, among=lead_time >= make_dt_interval(lit(days))
        )
        for days in days_before
    }
    bookings = aggregate_per_booking(
        warehouse.read("flight_bookings"),
        flights.select("flight_id", COUNTRY, "departure_ts"),
        **curve_points,
    )
    return (
        bookings.unionByName(flights.select(COUNTRY), allowMissingColumns=True)
        .groupBy(COUNTRY)
        .agg(*[count_if(name).alias(name) for name in curve_points])
        .unpivot(COUNTRY, list(curve_points), "days_before", "number_of_passengers")
        .withColumn("days_before", col("days_before").cast("int"))
    )


def booking_pace(
    spark: SparkSession,
    location: WarehouseLike,
    as_of: date | str,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Count confirmed passengers per country and upcoming month, with year-over-year growth.

    Uses booking statuses at the end of the day ``as_of``, for departures in the twelve months after
    that day's month. The baseline is the same months of the prior year, as of the same date a year
    earlier, which shows where demand is ahead or behind before the flights depart.
    """
    warehouse = Warehouse.at(spark, location)
    as_of_date = lit(str(as_of)).cast("date")
    month = truncate_to_month(col("departure_ts"))
    months_ahead = month_index(month) - month_index(as_of_date)
    flights = market.select(warehouse.read("flights")).filter(
        months_ahead.between(-11, 12)
    )
    flights = flights.select(
        "flight_id",
        COUNTRY,
        (months_ahead > 0).alias("is_coming"),
        when(months_ahead > 0, month)
        .otherwise(add_months(month, 12))
        .alias("departure_month"),
    )
    cutoff_date = when(col("is_coming"), as_of_date).otherwise(
        add_months(as_of_date, -12)
    )
    bookings = aggregate_per_booking(
        warehouse.read("flight_bookings").filter(col("event_day") <= as_of_date),
        flights,
        on_the_books=has_latest_status(
            CONFIRMED, among=col("event_day") <= cutoff_date
        ),
    )
    return (
        bookings.filter("on_the_books")
        .groupBy(COUNTRY, "departure_month")
        .agg(
            count_if("is_coming").alias("number_of_passengers"),
            count_if(~col("is_coming")).alias("passengers_year_before"),
        )
        .withColumn(
            "growth", try_divide("number_of_passengers", "passengers_year_before") - 1
        )
    )


def passenger_kilometres(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Sum confirmed passengers times great-circle distance per airline and departure month."""
    warehouse = Warehouse.at(spark, location)
    group_cols = ["operating_airline", "departure_month"]
    month = truncate_to_month(col("departure_ts")).alias("departure_month")
    flights = warehouse.read("flights").select(
        "flight_id", "operating_airline", month, *ROUTE_COLUMNS
    )
    routes = (
        trips(warehouse.read("flight_bookings"), flights)
        .groupBy(*group_cols, *ROUTE_COLUMNS)
        .count()
    )
    for role in ROLES:
        routes = join_airport_columns(
            routes, warehouse.read("airports"), role, "latitude", "longitude"
        )
    coordinates = [
        col(f"{role}_{axis}") for role in ROLES for axis in ("latitude", "longitude")
    ]
    passengers = col("count")
    distance = col("distance")
    return (
        routes.withColumn("distance", great_circle_km(*coordinates))
        .groupBy(*group_cols)
        .agg(
            F.sum(passengers).alias("number_of_passengers"),
            F.sum(when(distance.isNull(), passengers).otherwise(0)).alias(
                "without_distance"
            ),
            F.sum(coalesce(passengers * distance, lit(0.0))).alias("passenger_km"),
        )
    )


def codeshare_passengers(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Break down each operating airline's confirmed passengers by marketing airline.

    Reads the feed because the flights table keeps only one marketing airline per flight.
    """
    airline_cols = ["operating_airline", "marketing_airline"]
    legs = explode_by_passenger(
        explode_products(read_feed(Warehouse.at(spark, location)), "marketingAirline")
    )
    booking_events = legs.filter(col("uci").isNotNull()).select(
        *BOOKING_KEY,
        "booking_status",
        "event_ts",
        col("operatingAirline").alias("operating_airline"),
        col("marketingAirline").alias("marketing_airline"),
    )
    counts = (
        least_per_key(
            booking_events,
            BOOKING_KEY,
            [*latest_first(), *nulls_last("marketing_airline")],
        )
        .filter(has_status(CONFIRMED))
        .dropna(subset=airline_cols)
        .groupBy(*airline_cols)
        .agg(count("*").alias("number_of_passengers"))
    )
    operator_total = F.sum("number_of_passengers").over(
        Window.partitionBy("operating_airline")
    )
    return counts.withColumn(
        "operator_share", col("number_of_passengers") / operator_total
    )
