"""Load staged batches into the warehouse tables.

Each target table records the last staged batch it merged. A load merges all later batches, oldest
first, so loads are idempotent and no batch is lost if the next one is staged before it has been
merged.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, count, expr, lit, struct, when

from travel_mart import schemas
from travel_mart.functions.times import truncate_to_day
from travel_mart.operators.merge import (
    changed_column_names,
    diff_rows,
    find_new_rows,
    filter_by_keys,
)
from travel_mart.operators.skew import prefilter_by_keys
from travel_mart.plans import records
from travel_mart.plans.airports import with_airport_details
from travel_mart.plans.staging import read_raw_lines
from travel_mart.sources import booking_json
from travel_mart.sources.table import CommitMetadata, Table
from travel_mart.warehouse import WarehouseLike, Warehouse

NEW_PASSENGER_FIELDS = {"loyaltyTier": "loyalty_tier"}


def pending_batches(
    warehouse: Warehouse, staged_name: str, *applied_metadata: CommitMetadata
) -> Iterator[tuple[DataFrame, CommitMetadata]]:
    """Yield staged batches not covered by any ``applied_metadata``, each with its commit metadata."""
    staged = warehouse.table(staged_name)
    for version in min(
        (staged.versions_after(m.get(staged_name)) for m in applied_metadata), key=len
    ):
        if version.parts:
            yield staged.read(version.number), {staged_name: version.id}


def find_new_status_rows(history: Table, batch: DataFrame) -> DataFrame:
    """Return the batch's distinct status rows that are not already in the history.

    Only the days present in the batch are scanned. The batch is read more than once, so it should
    be materialized or cached.
    """
    if not history.exists:
        return batch.distinct()
    existing = prefilter_by_keys(
        filter_by_days(history.read(), collect_event_days(batch)), batch, batch.columns
    )
    return find_new_rows(batch, existing)


def collect_event_days(batch: DataFrame) -> list:
    """Collect distinct event dates, including None. Low cardinality keeps this safe for the driver."""
    return [
        day
        for (day,) in batch.select(truncate_to_day(col("event_ts")))
        .distinct()
        .collect()
    ]


def filter_by_days(df: DataFrame, days: list) -> DataFrame:
    """Filter to the given days with predicates that allow partition pruning and row group skipping."""
    event_day = col("event_day")
    non_null_days = [day for day in days if day is not None]
    predicate = lit(False)
    if non_null_days:
        literals = ", ".join(f"DATE '{day}'" for day in non_null_days)
        predicate = event_day.between(min(non_null_days), max(non_null_days)) & expr(
            f"event_day IN ({literals})"
        )
    return df.filter(predicate | event_day.isNull() if None in days else predicate)


def load_flights(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Enrich staged flights with airport countries and UTC offsets, and upsert them by key.

    A staged flight replaces the entire existing row. Returns the table after the merge.
    """
    warehouse = Warehouse.at(spark, location)
    flights = warehouse.table("flights")
    for batch, metadata in pending_batches(warehouse, "staged_flights", flights.marks):
        flights.append(
            with_airport_details(batch, warehouse.read("airports")), metadata
        )
        flights.tidy()
    return flights.read()


def load_passengers(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Upsert staged passengers by ``uci`` (last write wins) and return the merged table."""
    warehouse = Warehouse.at(spark, location)
    passengers = warehouse.table("passengers")
    for batch, metadata in pending_batches(
        warehouse, "staged_passengers", passengers.marks
    ):
        passengers.append(batch, metadata)
        passengers.tidy()
    return passengers.read()


def load_flight_bookings(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Append new staged statuses to the history, partitioned by day, and return the full history."""
    warehouse = Warehouse.at(spark, location)
    history = warehouse.table("flight_bookings")
    for batch, metadata in pending_batches(warehouse, "staged_bookings", history.marks):
        history.append(find_new_status_rows(history, batch), metadata)
    return history.read().drop("event_day")


def load_passengers_new_field(
    spark: SparkSession,
    location: WarehouseLike,
    inbox: object | None = None,
    new_fields: Mapping[str, str] = NEW_PASSENGER_FIELDS,
) -> DataFrame:
    """Upsert passengers from raw lines, adding new string columns to the table schema.

    ``new_fields`` maps source field names to column names. The schema evolves in the same commit,
    without a rewrite: rows loaded without a field, earlier or later, read it as null.
    """
    warehouse = Warehouse.at(spark, location)
    valid = booking_json.get_accepted_records(
        booking_json.parse_lines(read_raw_lines(warehouse, inbox), new_fields)
    )
    passenger_rows = records.explode_passengers(
        valid, {**records.PASSENGER_COLUMNS, **new_fields}
    )
    passengers = warehouse.table("passengers")
    passengers.append(records.get_latest_passengers(passenger_rows))
    passengers.tidy()
    return passengers.read()


def flight_merge_changes(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Classify each staged flight as insert, update or unchanged without running the merge."""
    warehouse = Warehouse.at(spark, location)
    batch = warehouse.read("staged_flights")
    value_columns = schemas.FLIGHT.names[1:]
    existing = prefilter_by_keys(warehouse.read("flights"), batch, ["flight_id"])
    joined = with_airport_details(batch, warehouse.read("airports")).join(
        existing.select("flight_id", struct(*value_columns).alias("stored")),
        "flight_id",
        "left",
    )
    is_new = col("stored").isNull()
    changed_columns = changed_column_names(
        {name: (col("stored")[name], col(name)) for name in value_columns}
    )
    changes = joined.withColumn(
        "changed_columns", when(is_new, array()).otherwise(changed_columns)
    )
    action = (
        when(is_new, "insert")
        .when(array_size("changed_columns") > 0, "update")
        .otherwise("unchanged")
    )
    return changes.select("flight_id", action.alias("merge_action"), "changed_columns")


def passenger_load_rollback(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Load the staged passengers, roll the load back, and return the reverted changes.

    The result contains rows found in only one of the two versions, labelled with that version.
    Both versions remain readable, and later loads do not reapply the rolled-back batch.
    """
    warehouse = Warehouse.at(spark, location)
    old_version = warehouse.table("passengers").number
    load_passengers(spark, warehouse)
    passengers = warehouse.table("passengers")
    new_version = passengers.number
    loaded_rows = passengers.read_appended(since=old_version)
    passengers.restore(old_version)

    old_df, new_df = (
        filter_by_keys(passengers.read(v), loaded_rows, ["uci"])
        for v in (old_version, new_version)
    )
    diff = diff_rows(old_df, new_df)
    version = when(col("added"), new_version).otherwise(old_version)
    return diff.select(version.alias("table_version"), *old_df.columns)


def partition_bookings_by_day(
    spark: SparkSession, location: WarehouseLike
) -> DataFrame:
    """Rewrite the full history partitioned by UTC day, with each file sorted by event time.

    Use this to partition an imported history or compact the small files left by repeated loads.
    Returns the row count and event time range per day, read from the rewritten table.
    """
    history = Warehouse.at(spark, location).table("flight_bookings")
    history.compact()
    return (
        history.read()
        .groupBy("event_day")
        .agg(
            count("*").alias("row_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
