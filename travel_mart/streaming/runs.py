"""End-to-end streaming pipeline that updates the warehouse from the live feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from travel_mart.operators.merge import find_new_rows
from travel_mart.operators.picking import greatest_per_key
from travel_mart.operators.skew import prefilter_by_keys
from travel_mart.plans import records
from travel_mart.plans.airports import with_airport_details
from travel_mart.plans.loads import find_new_status_rows
from travel_mart.plans.reports import CALENDAR_GROUPS, publish_totals
from travel_mart.plans.running_totals import refresh_totals
from travel_mart.plans.trips import HOME_MARKET, Market, demography
from travel_mart.scratch import cached
from travel_mart.session import run_concurrently
from travel_mart.sources.table import CommitMetadata
from travel_mart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed_stream,
    run_stream,
)
from travel_mart.warehouse import WarehouseLike, Warehouse


def stream_warehouse_run(
    spark: SparkSession,
    location: WarehouseLike,
    market: Market = HOME_MARKET,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge each feed batch into flights, passengers and history, and publish both reports.

    Late messages are always accepted but never overwrite newer data. Bookings are aggregated using
    the current flight and passenger details, even if those arrive or change later. Every step is
    idempotent, so restarts are safe. Returns the latest report by country, weekday and season.
    """
    warehouse = Warehouse.at(spark, location).for_parameters([market], [HOME_MARKET])

    def build_flights(entries_df: DataFrame) -> DataFrame:
        return with_airport_details(
            records.parse_flight_entries(entries_df), warehouse.read("airports")
        )

    def load_batch(batch_df: DataFrame, _: CommitMetadata) -> None:
        with cached(batch_df):
            flights_df = records.get_latest_flight_entries(batch_df)
            passengers_df = records.explode_passengers(batch_df).filter(
                col("uci").isNotNull()
            )
            run_concurrently(
                spark,
                lambda: _upsert_newer_entries(
                    warehouse, "flights", flights_df, build_flights
                ),
                lambda: _upsert_newer_entries(warehouse, "passengers", passengers_df),
            )
            history = warehouse.table("flight_bookings")
            history.append(
                find_new_status_rows(history, records.extract_booking_rows(batch_df))
            )
        history.tidy()
        publish_totals(warehouse, refresh_totals(warehouse, market))

    run_stream(
        read_feed_stream(warehouse, pace), warehouse, "warehouse_run", load_batch, pace
    )
    return warehouse.read("report_totals").select(*CALENDAR_GROUPS, *demography())


def _upsert_newer_entries(
    warehouse: Warehouse,
    name: str,
    entries_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df.drop("event_ts"),
) -> None:
    """Upsert entries that are newer than any previous feed entry with the same key."""
    target_table = warehouse.table(name)
    state_table = warehouse.table(f"newest_sent_{name}")
    key_columns = target_table.layout.key
    if state_table.exists:
        existing_df = prefilter_by_keys(state_table.read(), entries_df, key_columns)
        updates_df = find_new_rows(
            greatest_per_key(entries_df.unionByName(existing_df), key_columns),
            existing_df,
        )
    else:
        updates_df = greatest_per_key(entries_df, key_columns)
    with cached(updates_df):
        target_table.append(transform(updates_df))
        # Write the state last, so a batch that fails before this line upserts the same entries on retry.
        state_table.append(updates_df)
    target_table.tidy()
    state_table.tidy()
