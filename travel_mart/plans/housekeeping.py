"""Data profiling, archival and retention jobs for the warehouse tables."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from travel_mart import schemas
from travel_mart.functions.times import timestamp_literal
from travel_mart.operators.skew import HotKeys, repartition_by_keys, join_lookup
from travel_mart.plans.history import latest_statuses
from travel_mart.plans.loads import pending_batches
from travel_mart.scratch import materialize, materialize_and_count
from travel_mart.session import preferring
from travel_mart.warehouse import BOOKING_KEY, WarehouseLike, Warehouse

PROFILED_TABLES = ("airports", "flights", "passengers", "flight_bookings")
# Values from all columns are counted in a single DataFrame, with one field per data type.
PROFILE_VALUE_SCHEMA = schemas.struct(
    text=schemas.STRING,
    whole=schemas.LONG,
    real=schemas.DOUBLE,
    time=schemas.TIMESTAMP_NTZ,
)
# Tables with passenger identifiers, in deletion order, mapped to their staging tables.
PERSONAL_DATA_TABLES = {
    "passengers": "staged_passengers",
    "flight_bookings": "staged_bookings",
}
# Clean up a step's shuffle files as soon as its output is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

log = logging.getLogger(__name__)


def profile_stored_tables(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Profile each stored column: null count, distinct count, min, max and most frequent value.

    Counts are exact. Ties for the most frequent string resolve to the first in byte order. Each
    table is scanned once, with partial aggregation before the shuffle.
    """
    warehouse = Warehouse.at(spark, location)
    row_count = col("rows")
    unpivoted = [
        _unpivot_columns(name, warehouse.read(name).drop("event_day"))
        for name in PROFILED_TABLES
    ]
    grouped = reduce(DataFrame.union, unpivoted).groupBy(
        "table_name", "column_name", *PROFILE_VALUE_SCHEMA.names
    )
    numeric_value = coalesce("real", col("whole").cast("double"))
    is_not_null = (
        col("text").isNotNull() | numeric_value.isNotNull() | col("time").isNotNull()
    )
    frequency_sort_key = when(is_not_null, struct((-row_count).alias("rarity"), "text"))
    return (
        grouped.agg(F.sum(row_count).alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_not_null, 0).otherwise(row_count)).alias("null_count"),
            count_if(is_not_null).alias("distinct_values"),
            F.max(when(is_not_null, row_count).otherwise(0)).alias("top_value_rows"),
            F.min(frequency_sort_key)["text"].alias("top_text"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("time").alias("min_ts"),
            F.max("time").alias("max_ts"),
        )
    )


def archive_flown_history(
    spark: SparkSession, location: WarehouseLike, before: date | str
) -> DataFrame:
    """Move superseded statuses of flights that departed before a cutoff to ``archived_bookings``.

    The latest row per flight and non-null ``uci`` is retained, so reports scan less data and return
    the same results. Jobs that read earlier statuses no longer see the archived rows. Returns the
    rows of both tables, labelled by ``stored_in``.
    """
    warehouse = Warehouse.at(spark, location)
    columns = schemas.BOOKING.names
    history = warehouse.table("flight_bookings")
    archive = warehouse.table("archived_bookings")
    # Roll back an interrupted run's archive write. The history commits last, so it still has the rows.
    committed_version = history.marks.get("archive_version", 0)
    if archive.number != committed_version:
        archive.restore(committed_version)

    departed_flights = warehouse.read("flights").filter(
        col("departure_ts") < timestamp_literal(before)
    )
    closed_flags = departed_flights.select("flight_id", lit(True).alias("is_closed"))
    statuses = history.read().select(*columns)
    hot_keys = HotKeys(statuses, ["flight_id"], BOOKING_KEY)
    with preferring(spark, SHUFFLE_CLEANUP_SETTINGS):
        flagged = materialize(
            join_lookup(statuses, closed_flags, "flight_id", "left", sized_by=hot_keys)
        )
        closed_rows = repartition_by_keys(
            flagged.filter("is_closed").select(*columns), BOOKING_KEY, sized_by=hot_keys
        )
        open_rows = flagged.filter("is_closed IS NULL").select(*columns)
        latest = materialize(latest_statuses(closed_rows))
        archive.append(
            closed_rows.exceptAll(
                repartition_by_keys(latest, BOOKING_KEY, sized_by=hot_keys)
            )
        )
        if archive.number != committed_version:
            history.replace(
                open_rows.union(latest), {"archive_version": archive.number}
            )

    sources = {"history": history.read(), "archive": archive.read()}
    labelled = [
        df.select(lit(name).alias("stored_in"), *columns)
        for name, df in sources.items()
    ]
    return reduce(DataFrame.union, labelled)


def erase_lapsed_passengers(
    spark: SparkSession, location: WarehouseLike, before: date | str
) -> DataFrame:
    """Delete passengers whose last booking event and last departure precede a cutoff date.

    Rows are deleted from ``passengers`` before the history, so a retry after an interrupted run
    finds the same passengers. Passengers who are staged or have no known timestamp are retained.
    Returns each erased ``uci`` with its ``last_activity`` and what this run deleted.

    Files written by earlier runs are not removed. To complete the erasure, delete the directories
    returned by ``list_unused_folders`` with one version retained, and the tables' source files.
    """
    warehouse = Warehouse.at(spark, location)
    history = warehouse.table("flight_bookings").read()
    departures = warehouse.read("flights").select("flight_id", "departure_ts")
    statuses_with_uci = history.filter(col("uci").isNotNull())
    existing_passengers = warehouse.read("passengers").select(
        "uci", lit(True).alias("passenger_deleted")
    )
    lapsed, lapsed_count = materialize_and_count(
        join_lookup(
            statuses_with_uci, departures, "flight_id", "left", sized_by=history
        )
        .groupBy("uci")
        .agg(
            F.max(greatest("event_ts", "departure_ts")).alias("last_activity"),
            F.count("*").alias("booking_rows_deleted"),
        )
        .filter(col("last_activity") < timestamp_literal(before))
        .join(_staged_ucis(warehouse), "uci", "left_anti")
        .join(existing_passengers.distinct(), "uci", "left")
        .fillna({"passenger_deleted": False})
        .select("uci", "last_activity", "passenger_deleted", "booking_rows_deleted")
    )
    lapsed_flags = lapsed.select("uci", lit(True).alias("is_lapsed"))
    for table in map(warehouse.table, PERSONAL_DATA_TABLES):
        if lapsed_count:
            df = table.read()
            flagged = join_lookup(df, lapsed_flags, "uci", "left", sized_by=df)
            table.replace(flagged.filter("is_lapsed IS NULL").select(*df.columns))
            table.free_earlier_versions()
        if unused_folders := table.unused_folders(keep_versions=1):
            log.warning(
                "%s: %d unused folders may hold erased rows",
                table.folder,
                len(unused_folders),
            )
    return lapsed


def _staged_ucis(warehouse: Warehouse) -> DataFrame:
    """Return the distinct ``uci`` values in the latest staged batch and all pending batches."""
    batches = [warehouse.read("passengers").limit(0)]
    for table_name, staged_name in PERSONAL_DATA_TABLES.items():
        if warehouse.has(staged_name):
            pending = pending_batches(
                warehouse, staged_name, warehouse.table(table_name).marks
            )
            batches += [batch for batch, _ in pending] or [warehouse.read(staged_name)]
    return reduce(
        DataFrame.union, [batch.select("uci") for batch in batches]
    ).distinct()


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, plus a zero-count row per column so empty tables appear."""

    def build_value_struct(column: StructField, value: Column, count: int) -> Column:
        data_type = schemas.LONG if column.dataType == schemas.INT else column.dataType
        typed_values = [
            (value if field.dataType == data_type else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in PROFILE_VALUE_SCHEMA
        ]
        return struct(
            lit(column.name).alias("column_name"),
            *typed_values,
            lit(count).alias("rows"),
        )

    table_col = lit(table_name).alias("table_name")
    value_structs = array(
        *[build_value_struct(column, col(column.name), 1) for column in df.schema]
    )
    null_structs = array(
        *[build_value_struct(column, lit(None), 0) for column in df.schema]
    )
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        table_col, inline(null_structs)
    )
    return df.select(table_col, inline(value_structs)).union(placeholders)
