"""Change history of booking statuses and passenger attributes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from travel_mart import schemas
from travel_mart.functions.statuses import CONFIRMED, has_status, latest_first
from travel_mart.functions.times import HOUR, elapsed
from travel_mart.operators.picking import greatest_per_key, least_per_key
from travel_mart.operators.timelines import (
    NeighboursFn,
    analyse_timelines,
    build_validity_periods,
)
from travel_mart.plans.records import PASSENGER_COLUMNS, explode_passengers
from travel_mart.plans.staging import read_feed
from travel_mart.warehouse import BOOKING_KEY, WarehouseLike, Warehouse


def latest_statuses(statuses: DataFrame) -> DataFrame:
    """Return the latest row per booking with a non-null ``uci``, for batch or streaming input."""
    statuses_with_uci = statuses.filter(col("uci").isNotNull()).select(
        *schemas.BOOKING.names
    )
    return least_per_key(statuses_with_uci, BOOKING_KEY, latest_first())


def latest_booking_status(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Return the current status of each passenger on each flight."""
    latest = latest_statuses(Warehouse.at(spark, location).read("flight_bookings"))
    return latest.withColumn("is_confirmed", has_status(CONFIRMED))


def booking_status_periods(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Return contiguous status periods per booking; the current period has a null ``valid_to``."""

    def build_status_periods(
        statuses: DataFrame, neighbours: NeighboursFn
    ) -> DataFrame:
        periods = build_validity_periods(
            statuses, neighbours, "event_ts", ["booking_status"]
        )
        return periods.select(*BOOKING_KEY, "booking_status", "valid_from", "valid_to")

    return _analyse_booking_timelines(
        Warehouse.at(spark, location), build_status_periods
    )


def status_transitions(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Return the frequency and mean duration in hours of each booking status transition."""

    def extract_transitions(statuses: DataFrame, neighbours: NeighboursFn) -> DataFrame:
        statuses_with_next = neighbours(statuses).filter(col("next").isNotNull())
        return statuses_with_next.select(
            col("booking_status").alias("from_status"),
            col("next.booking_status").alias("to_status"),
            elapsed(col("event_ts"), col("next.event_ts"), HOUR).alias("hours"),
        )

    counts = (
        _analyse_booking_timelines(Warehouse.at(spark, location), extract_transitions)
        .groupBy("from_status", "to_status")
        .agg(count("*").alias("transitions"), avg("hours").alias("mean_hours"))
    )
    from_status_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return counts.withColumn("from_share", col("transitions") / from_status_total)


def passenger_history(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Build an SCD Type 2 history of passenger age, type and category, which loads overwrite."""
    tracked_columns = ["age", "passenger_type", "category"]
    source_fields = ("uci", "age", "category", "crid", "passengerType")
    passengers = explode_passengers(
        read_feed(Warehouse.at(spark, location)),
        {name: PASSENGER_COLUMNS[name] for name in source_fields},
    ).filter(col("uci").isNotNull() & col("event_ts").isNotNull())

    def build_versions(df: DataFrame, neighbours: NeighboursFn) -> DataFrame:
        deduplicated = greatest_per_key(df, ["uci", "event_ts"]).drop("crid")
        periods = build_validity_periods(
            deduplicated, neighbours, "event_ts", tracked_columns
        )
        version_number = col("position").cast("int").alias("version_number")
        return periods.select(
            "uci", version_number, *tracked_columns, "valid_from", "valid_to"
        )

    return analyse_timelines(passengers, ["uci"], ["event_ts"], build_versions)


def _analyse_booking_timelines(
    warehouse: Warehouse, analyse: Callable[[DataFrame, NeighboursFn], DataFrame]
) -> DataFrame:
    """Analyse each booking's rows without nulls, keeping the minimum status per timestamp."""

    def deduplicate_and_analyse(df: DataFrame, neighbours: NeighboursFn) -> DataFrame:
        return analyse(least_per_key(df, [*BOOKING_KEY, "event_ts"]), neighbours)

    complete_rows = warehouse.read("flight_bookings").select(*schemas.BOOKING.names)
    for name in complete_rows.columns:
        complete_rows = complete_rows.filter(col(name).isNotNull())
    return analyse_timelines(
        complete_rows, BOOKING_KEY, ["event_ts"], deduplicate_and_analyse
    )
