"""Preconfigured jobs for the March to September 2024 booking season.

The reports have no default period; this module shows how to configure a fixed one.
"""

from pyspark.sql import DataFrame, SparkSession

from travel_mart.plans import demand, housekeeping, reports
from travel_mart.warehouse import WarehouseLike

START, END = "2024-03-01", "2024-09-30"
FLOWN_BEFORE = "2024-07-01"
RETAINED_FROM = "2024-01-01"


def season_report(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Publish both reports for the bookings last updated during the season."""
    return reports.report_date_range(spark, location, START, END)


def planning_report(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Publish the planning report for the season."""
    return reports.publish_planning_report(spark, location, START, END)


def passengers_at_the_close(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Count passengers per country as of the season end, and how many are still confirmed."""
    return reports.report_as_of(spark, location, START, END)


def pace_at_the_close(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Return the year-over-year booking pace for upcoming months, as of the season end."""
    return demand.booking_pace(spark, location, END)


def archive_earlier_flights(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Archive the superseded statuses of flights that departed before ``FLOWN_BEFORE``."""
    return housekeeping.archive_flown_history(spark, location, FLOWN_BEFORE)


def erase_earlier_passengers(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Erase the passengers who have neither booked nor flown since ``RETAINED_FROM``."""
    return housekeeping.erase_lapsed_passengers(spark, location, RETAINED_FROM)
