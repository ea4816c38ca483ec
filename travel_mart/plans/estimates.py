"""Approximate aggregations using sketches, whose size is bounded regardless of input row count."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from travel_mart.functions.statuses import CONFIRMED, first_confirmation_time
from travel_mart.functions.times import DAY, elapsed
from travel_mart.plans.demand import ROUTE_COLUMNS
from travel_mart.plans.reports import COUNTRY
from travel_mart.plans.staging import read_feed
from travel_mart.plans.trips import HOME_MARKET, Market, aggregate_per_booking, trips
from travel_mart.scratch import materialize
from travel_mart.warehouse import WarehouseLike, Warehouse

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LEAD_TIME_QUANTILES = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9}
# Pre-aggregate route sketches in this many groups to avoid merging them all in a single task.
MERGE_GROUPS = 256


def approx_travellers_by_country(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Return the exact trip count and approximate distinct passenger count per country."""
    warehouse = Warehouse.at(spark, location)
    flights = market.select(warehouse.read("flights")).select("flight_id", COUNTRY)
    estimate = least(hll_sketch_estimate(_passenger_sketch()), count("*"))
    return (
        trips(warehouse.read("flight_bookings"), flights)
        .groupBy(COUNTRY)
        .agg(count("*").alias("trips"), estimate.alias("travellers"))
    )


def approx_rolling_bookers(
    spark: SparkSession, location: WarehouseLike, window_days: int = 30
) -> DataFrame:
    """Estimate distinct active passengers per day and over the rolling window ending that day.

    Stores one sketch per day in ``daily_booker_sketches``; see :func:`approx_bookers_between`.
    """
    warehouse = Warehouse.at(spark, location)
    history = warehouse.read("flight_bookings").dropna(subset=["uci", "event_day"])
    sketches = warehouse.table("daily_booker_sketches")
    sketches.replace(
        history.groupBy("event_day").agg(_passenger_sketch().alias("sketch"))
    )

    day_offset = explode(sequence(lit(0), lit(window_days - 1))).alias("age")
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.read()
        .select("*", day_offset)
        .groupBy(date_add("event_day", "age").alias("event_day"))
        .agg(
            F.max(daily_estimate).alias("day_bookers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("window_bookers"),
        )
        .filter(col("day_bookers").isNotNull())
    )


def approx_bookers_between(
    spark: SparkSession, location: WarehouseLike, start: date | str, end: date | str
) -> DataFrame:
    """Estimate distinct active passengers in an inclusive date range from the stored sketches."""
    sketches = Warehouse.at(spark, location).read("daily_booker_sketches")
    sketches_in_range = sketches.filter(col("event_day").between(str(start), str(end)))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("bookers")
    )


def approx_lead_time_quantiles(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Estimate quantiles of the days from first confirmation to departure, per country."""
    warehouse = Warehouse.at(spark, location)
    flights = market.select(warehouse.read("flights")).filter(
        col("departure_ts").isNotNull()
    )
    confirmations = warehouse.read("flight_bookings").filter(
        col("booking_status") == CONFIRMED
    )
    bookings = aggregate_per_booking(
        confirmations.filter(col("event_ts").isNotNull()),
        flights.select("flight_id", COUNTRY, "departure_ts"),
        confirmed_ts=first_confirmation_time(),
    )
    lead_days = elapsed(col("confirmed_ts"), col("departure_ts"), DAY)
    quantiles = percentile_approx(
        lead_days, [*LEAD_TIME_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return bookings.groupBy(COUNTRY).agg(
        count("*").alias("bookings"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(LEAD_TIME_QUANTILES)
        ],
    )


def approx_busiest_routes(
    spark: SparkSession, location: WarehouseLike, share: float = 0.01
) -> DataFrame:
    """Return routes with at least ``share`` of the feed's products, with approximate counts.

    The sketch error is below ``share / 4`` and the threshold is ``0.75 * share``, so the result
    includes every qualifying route and no route below ``share / 2``.
    """
    airport_pairs = arrays_zip(
        col("products.flight.originAirport").alias(ROUTE_COLUMNS[0]),
        col("products.flight.destinationAirport").alias(ROUTE_COLUMNS[1]),
    )
    routes = (
        read_feed(Warehouse.at(spark, location)).select(inline(airport_pairs)).dropna()
    )
    top_k = round(10 / share)
    max_items_tracked = round(20 / share)
    merge_group = (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    summaries = materialize(
        routes.select(to_json(array(*ROUTE_COLUMNS)).alias("route"), merge_group)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k(route, {top_k}, {max_items_tracked})").alias("busiest"),
            count("*").alias("entries"),
        )
    )
    route = from_json("item", "array<string>")
    total_entries = summaries.agg(F.sum("entries")).scalar()
    return (
        summaries.select(inline("busiest"))
        .groupBy(
            *[route[index].alias(name) for index, name in enumerate(ROUTE_COLUMNS)]
        )
        .agg(F.sum("count").alias("product_entries"))
        .filter(col("product_entries") >= 0.75 * share * total_entries)
    )


def _passenger_sketch() -> Column:
    """Build an HLL sketch of ``uci``, hashing first so that empty strings are counted too."""
    return hll_sketch_agg(xxhash64("uci"), SKETCH_BITS)
