"""Group confirmed legs into journeys to find each passenger's true origin and destination.

A leg is a connection if it departs from the previous leg's destination within 24 hours of arrival
and does not return to that leg's origin.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    struct,
    when,
)

from travel_mart.functions.times import DAY, HOUR, MINUTE, elapsed
from travel_mart.operators.timelines import NeighboursFn, analyse_timelines
from travel_mart.plans.demand import ROUTE_COLUMNS
from travel_mart.plans.trips import HOME_MARKET, Market, trips
from travel_mart.scratch import materialize
from travel_mart.warehouse import BOOKING_KEY, WarehouseLike, Warehouse

MAX_LAYOVER = "INTERVAL 24 HOURS"
# Placeholder uci shared by all unnamed group booking seats.
GROUP_SEATS = "0000000000000000"
LEG_COLUMNS = (*ROUTE_COLUMNS, "departure_ts", "arrival_ts")
COUNTRY_COLUMNS = ("origin_country", "destination_country")


def filter_valid_flights(flights: DataFrame) -> DataFrame:
    """Return flights with non-null airports and an arrival time after the departure time."""
    return flights.dropna(subset=list(ROUTE_COLUMNS)).filter(
        col("arrival_ts") > col("departure_ts")
    )


def hub_connections(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Return connection counts and mean layover per hub, origin country and destination country."""

    def extract_connections(legs: DataFrame, neighbours: NeighboursFn) -> DataFrame:
        connecting_legs = neighbours(legs).filter(
            _is_connection(col("previous"), struct(*LEG_COLUMNS))
        )
        return connecting_legs.select(
            col("origin_airport").alias("hub_airport"),
            "previous.origin_country",
            "destination_country",
            elapsed(col("previous.arrival_ts"), col("departure_ts"), MINUTE).alias(
                "wait"
            ),
        )

    return (
        _analyse_leg_timelines(
            Warehouse.at(spark, location), extract_connections, *COUNTRY_COLUMNS
        )
        .groupBy("hub_airport", "origin_country", "destination_country")
        .agg(count("*").alias("connections"), avg("wait").alias("mean_wait_minutes"))
    )


def passenger_journeys(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Return one row per journey, from its first departure to its last arrival."""
    return _analyse_leg_timelines(Warehouse.at(spark, location), _build_journeys)


def new_route_candidates(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Find multi-leg destinations from the market's country that its airline does not serve nonstop."""
    warehouse = Warehouse.at(spark, location)
    journeys = _analyse_leg_timelines(warehouse, _build_journeys, "origin_country")
    nonstop_destinations = (
        market.select(warehouse.read("flights"))
        .select("destination_airport")
        .distinct()
    )
    return (
        journeys.filter((col("leg_count") > 1) & market.departs_here())
        .groupBy("destination_airport")
        .agg(
            count("*").alias("journeys"),
            count_distinct("uci").alias("travellers"),
            avg(elapsed(col("departure_ts"), col("arrival_ts"), HOUR)).alias(
                "mean_hours"
            ),
        )
        .join(nonstop_destinations, "destination_airport", "left_anti")
    )


def length_of_stay(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Compute length of stay per destination country for round trips from the market's country.

    A stay is the time between an outbound journey and the passenger's next journey, provided that
    the next journey departs from the outbound destination after arrival and ends at the origin.
    """

    def extract_stays(legs: DataFrame, neighbours: NeighboursFn) -> DataFrame:
        journeys = _build_journeys(legs, neighbours).withColumnRenamed(
            "first_flight_id", "flight_id"
        )
        next_journey = col("next")
        is_round_trip = (
            (next_journey["origin_airport"] == col("destination_airport"))
            & (next_journey["destination_airport"] == col("origin_airport"))
            & (next_journey["departure_ts"] >= col("arrival_ts"))
        )
        stay_days = elapsed(col("arrival_ts"), next_journey["departure_ts"], DAY)
        return (
            neighbours(journeys)
            .filter(market.departs_here() & is_round_trip)
            .select("destination_country", stay_days.alias("days"))
        )

    return (
        _analyse_leg_timelines(
            Warehouse.at(spark, location), extract_stays, *COUNTRY_COLUMNS
        )
        .groupBy("destination_country")
        .agg(
            count("*").alias("stays"),
            avg("days").alias("mean_days"),
            count_if(col("days") < 7).alias("under_a_week"),
        )
    )


def double_bookings(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Find confirmed legs that overlap an earlier leg of the same passenger.

    Reports count both legs even though a passenger can only fly one. Each overlapping leg appears
    once, paired with the earlier leg that arrives last. ``is_group_seat`` flags unnamed group
    seats, which share a ``uci`` but do not represent a single passenger.
    """

    def find_overlaps(legs: DataFrame, neighbours: NeighboursFn) -> DataFrame:
        landings = legs.withColumn(
            "landing", struct("arrival_ts", "flight_id", *ROUTE_COLUMNS)
        )
        earlier_leg = col("peak")
        overlap_end = least("arrival_ts", earlier_leg["arrival_ts"])
        same_route = array(*ROUTE_COLUMNS) == array(
            *[earlier_leg[name] for name in ROUTE_COLUMNS]
        )
        return (
            neighbours(landings, peak="landing")
            .filter(col("departure_ts") < earlier_leg["arrival_ts"])
            .select(
                *BOOKING_KEY,
                earlier_leg["flight_id"].alias("earlier_flight_id"),
                elapsed(col("departure_ts"), overlap_end, MINUTE).alias(
                    "overlap_minutes"
                ),
                same_route.alias("same_route"),
                (col("uci") == GROUP_SEATS).alias("is_group_seat"),
            )
        )

    return _analyse_leg_timelines(Warehouse.at(spark, location), find_overlaps)


def _analyse_leg_timelines(
    warehouse: Warehouse,
    analyse: Callable[[DataFrame, NeighboursFn], DataFrame],
    *extra_columns: str
) -> DataFrame:
    flights = filter_valid_flights(warehouse.read("flights")).select(
        "flight_id", *LEG_COLUMNS, *extra_columns
    )
    legs = materialize(
        trips(warehouse.read("flight_bookings"), flights).drop("event_ts")
    )
    return analyse_timelines(legs, ["uci"], ["departure_ts", "flight_id"], analyse)


def _is_connection(inbound: Column, outbound: Column) -> Column:
    layover = outbound["departure_ts"] - inbound["arrival_ts"]
    is_connection = (
        (outbound["origin_airport"] == inbound["destination_airport"])
        & (outbound["destination_airport"] != inbound["origin_airport"])
        & layover.between(expr("INTERVAL 0 HOURS"), expr(MAX_LAYOVER))
    )
    return coalesce(is_connection, lit(False))


def _build_journeys(legs: DataFrame, neighbours: NeighboursFn) -> DataFrame:
    """Build one row per journey by filtering to its first and last legs and pairing them."""
    leg = struct(*LEG_COLUMNS)
    boundary_legs = (
        neighbours(legs)
        .select(
            *legs.columns,
            col("position").alias("leg_number"),
            (~_is_connection(col("previous"), leg)).alias("opens"),
            (~_is_connection(leg, col("next"))).alias("closes"),
        )
        .filter(col("opens") | col("closes"))
    )

    def get_last_leg_value(name: str) -> Column:
        return when(col("closes"), col(name)).otherwise(col("next")[name]).alias(name)

    country_columns = {
        "origin_country": col("origin_country"),
        "destination_country": get_last_leg_value("destination_country"),
    }
    return (
        neighbours(boundary_legs)
        .filter("opens")
        .select(
            "uci",
            col("flight_id").alias("first_flight_id"),
            "origin_airport",
            get_last_leg_value("destination_airport"),
            "departure_ts",
            get_last_leg_value("arrival_ts"),
            (get_last_leg_value("leg_number") - col("leg_number") + 1)
            .cast("int")
            .alias("leg_count"),
            *[
                column
                for name, column in country_columns.items()
                if name in legs.columns
            ],
        )
    )
