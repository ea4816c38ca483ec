"""End-to-end batch pipeline that loads the inboxes and publishes the reports in one Spark session."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from travel_mart.plans import airports, loads, reports, staging
from travel_mart.plans.trips import HOME_MARKET, Market, Period
from travel_mart.session import run_concurrently
from travel_mart.warehouse import WarehouseLike, Warehouse

STAGED_TABLES = ("staged_flights", "staged_passengers", "staged_bookings")
MERGED_TABLES = ("flights", "passengers", "flight_bookings")


def run_warehouse(
    spark: SparkSession,
    location: WarehouseLike,
    airports_inbox: object,
    bookings_inbox: object,
    archive: object,
    start: date | str | None = None,
    end: date | str | None = None,
    market: Market = HOME_MARKET,
) -> reports.Reports | None:
    """Load all pending files and overwrite both reports. The first run creates the warehouse.

    The dates filter the reports, not the loads, and apply only if both are given. Returns the
    reports, or None if no bookings have been delivered yet.
    """
    warehouse = Warehouse.at(spark, location)
    period = Period.of(start, end)
    run_concurrently(
        spark,
        lambda: airports.load_airports(spark, warehouse, airports_inbox, archive),
        lambda: staging.stage_bookings(spark, warehouse, bookings_inbox, archive),
    )
    _merge_staged(warehouse)
    if not warehouse.has("flight_bookings"):
        return None
    return reports.publish_reports(warehouse, period, market)


def load_bookings(
    spark: SparkSession, location: WarehouseLike, inbox: object, archive: object
) -> None:
    """Stage the booking files and merge all staged data into the three target tables.

    Each step resumes from persisted state, so rerunning the same call after a failure at any point
    completes the load.
    """
    warehouse = Warehouse.at(spark, location)
    staging.stage_bookings(spark, warehouse, inbox, archive)
    _merge_staged(warehouse)


def table_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current version of each merge target table."""
    return {name: warehouse.table(name).number for name in MERGED_TABLES}


def table_growth(warehouse: Warehouse, since: Mapping[str, int]) -> DataFrame:
    """Return each table's row count at a version from :func:`table_versions` and its current count."""
    row_counts = []
    for name, version in since.items():
        table = warehouse.table(name)
        snapshots = (
            {True: table.read(), False: table.read(version)}
            if version
            else {True: table.read()}
        )
        flagged_snapshots = [
            df.select(lit(is_current).alias("is_now"))
            for is_current, df in snapshots.items()
        ]
        row_counts.append(
            reduce(DataFrame.union, flagged_snapshots).agg(
                lit(name).alias("table_name"),
                count_if(~col("is_now")).alias("rows_before"),
                count_if("is_now").alias("rows_after"),
            )
        )
    return reduce(DataFrame.union, row_counts)


def _merge_staged(warehouse: Warehouse) -> None:
    """Merge the staging tables into their targets, then clear them.

    Bookings are committed last, so readers never see a booking without its flight and passenger.
    """
    spark = warehouse.spark
    if warehouse.has("staged_bookings"):
        # Open the tables before merging, so clear() fails if another batch is staged concurrently.
        staging_tables = [warehouse.table(name) for name in STAGED_TABLES]
        run_concurrently(
            spark,
            lambda: loads.load_flights(spark, warehouse),
            lambda: loads.load_passengers(spark, warehouse),
        )
        loads.load_flight_bookings(spark, warehouse)
        for table in staging_tables:
            table.clear()
