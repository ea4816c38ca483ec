"""Load raw booking lines and feed messages into the staging layer."""

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    convert_timezone,
    count_if,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import StructType

from travel_mart import schemas
from travel_mart.functions.times import flight_time
from travel_mart.operators.skew import repartition_if_small
from travel_mart.plans import records
from travel_mart.scratch import materialize
from travel_mart.session import run_concurrently
from travel_mart.sources import booking_json
from travel_mart.sources.files import Location
from travel_mart.sources.inbox import (
    archive_batch,
    list_deliveries,
    read_lines,
    batch_commit_metadata,
    find_committed_batch,
    claim_batch,
)
from travel_mart.sources.table import CommitMetadata, Table
from travel_mart.warehouse import WarehouseLike, Warehouse

# Hidden subdirectory of a batch for files that were already ingested.
SEEN_BEFORE = "_seen_before"


def read_raw_lines(warehouse: Warehouse, inbox: object | None = None) -> DataFrame:
    """Read raw lines from the inbox's JSON files, or from ``booking_lines`` if no inbox is given.

    Lines read from files get a ``line_id`` that is unique within this read.
    """
    if inbox is None:
        return repartition_if_small(warehouse.read("booking_lines"), "line_id")
    inbox = Location(warehouse.spark, inbox)
    lines = _read_inbox_lines(warehouse.spark, inbox if inbox.exists() else None)
    return lines.select(monotonically_increasing_id().alias("line_id"), "*")


def read_feed(warehouse: Warehouse) -> DataFrame:
    """Return the records of all feed messages received so far."""
    return booking_json.extract_feed_records(warehouse.read("booking_events"))


def stage_bookings(
    spark: SparkSession, location: WarehouseLike, inbox: object, archive: object
) -> bool:
    """Split the JSON-lines files in the inbox into staged passengers, flights and bookings.

    The JSON is parsed once. Invalid lines go to the quarantine table, which is committed last and
    records the batch in its commit metadata, so files are archived only after all writes succeed.
    This is a no-op if there is no input. Returns whether a batch was staged.
    """
    warehouse = Warehouse.at(spark, location).lasting()
    inbox = Location(spark, inbox)
    archive = Location(spark, archive) / "bookings"
    quarantine = warehouse.table("quarantine")
    archive_batch(inbox, quarantine.marks, archive)
    if not (batch := claim_batch(inbox)):
        return False

    parsed = materialize(booking_json.parse_lines(read_lines(batch)))
    valid_records = booking_json.get_accepted_records(parsed)
    passengers = records.get_latest_passengers(
        records.explode_passengers(valid_records)
    )
    flights = records.get_latest_flights(valid_records)
    bookings = records.extract_booking_rows(valid_records).distinct()
    run_concurrently(
        spark,
        lambda: warehouse.table("staged_passengers").replace(passengers),
        lambda: warehouse.table("staged_flights").replace(flights),
        lambda: warehouse.table("staged_bookings").replace(bookings),
    )
    quarantine.append(
        booking_json.get_rejected_lines(parsed), batch_commit_metadata(batch)
    )
    archive_batch(inbox, quarantine.marks, archive)
    return True


def ingest_new_files(
    spark: SparkSession, location: WarehouseLike, inbox: object, archive: object
) -> DataFrame:
    """Append the valid records from new files to ``ingested_records``.

    Files are deduplicated by name against ``archived_files``; duplicates are archived without being
    read. Records and batch metadata are committed atomically, so restarts are idempotent. Returns
    one row per new file with its valid and rejected line counts and its event time range.
    """
    warehouse = Warehouse.at(spark, location).lasting()
    inbox = Location(spark, inbox)
    archive = Location(spark, archive) / "bookings"
    ingested_table = warehouse.table("ingested_records")
    file_manifest = warehouse.table("archived_files")
    _finalize_committed_batch(ingested_table.marks, file_manifest, inbox, archive)

    batch = claim_batch(inbox)
    if batch and file_manifest.exists:
        duplicate_files = _batch_file_names(spark, batch).join(
            file_manifest.read(), "file_name", "left_semi"
        )
        duplicates_dir = batch / SEEN_BEFORE / uuid.uuid4().hex
        duplicates_dir.make_folder()
        batch.move_entries(
            (name for (name,) in duplicate_files.toLocalIterator()), duplicates_dir
        )
    new_file_names = _batch_file_names(spark, batch)
    parsed = materialize(booking_json.parse_lines(_read_inbox_lines(spark, batch)))
    if batch:
        ingested_table.append(
            booking_json.get_accepted_records(parsed), batch_commit_metadata(batch)
        )
        _finalize_committed_batch(ingested_table.marks, file_manifest, inbox, archive)

    # Union with the file names so that empty files are also reported.
    return (
        parsed.select("file_name", "verdict", "event_ts")
        .unionByName(new_file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(booking_json.is_accepted()).alias("valid_lines"),
            count_if(booking_json.is_rejected()).alias("rejected_lines"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def read_booking_records(
    spark: SparkSession, location: WarehouseLike, inbox: object | None = None
) -> DataFrame:
    """Write the valid lines to the typed, nested table ``booking_records``.

    Reads the table back and returns a summary of each record's passengers, statuses and destinations.
    """
    warehouse = Warehouse.at(spark, location)
    table = warehouse.table("booking_records")
    table.replace(
        booking_json.get_accepted_records(
            booking_json.parse_lines(read_raw_lines(warehouse, inbox))
        )
    )
    summary_fields = {
        "ucis": "passengers.uci",
        "ages": "passengers.age",
        "booking_statuses": "products.bookingStatus",
        "destination_airports": "products.flight.destinationAirport",
    }
    array_columns = [
        coalesce(path, array()).alias(name) for name, path in summary_fields.items()
    ]
    return table.read().select("line_id", "file_name", "event_ts", *array_columns)


def quarantine_booking_lines(
    spark: SparkSession, location: WarehouseLike, inbox: object | None = None
) -> DataFrame:
    """Split raw lines into ``booking_records`` and ``rejected_lines``, and return the rejected lines.

    A rejected line keeps its raw text and source, with a reason of ``malformed`` or ``wrong_type``.
    """
    warehouse = Warehouse.at(spark, location)
    parsed = materialize(booking_json.parse_lines(read_raw_lines(warehouse, inbox)))
    run_concurrently(
        spark,
        lambda: warehouse.table("booking_records").replace(
            booking_json.get_accepted_records(parsed)
        ),
        lambda: warehouse.table("rejected_lines").replace(
            booking_json.get_rejected_lines(parsed)
        ),
    )
    return warehouse.read("rejected_lines")


def extract_passengers(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Stage one row per passenger in the feed, with their latest details."""
    warehouse = Warehouse.at(spark, location)
    staging_table = warehouse.table("staged_passengers")
    staging_table.replace(
        records.get_latest_passengers(records.explode_passengers(read_feed(warehouse)))
    )
    return staging_table.read()


def extract_flights(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Stage one row per booked flight in the feed, with its key and parsed timestamps."""
    warehouse = Warehouse.at(spark, location)
    staging_table = warehouse.table("staged_flights")
    staging_table.replace(records.get_latest_flights(read_feed(warehouse)))
    return staging_table.read()


def flatten_passenger_legs(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Flatten the feed to one row per message, passenger and product, with details as received."""
    flight = col("product.flight")
    legs = (
        read_feed(Warehouse.at(spark, location))
        .select("*", posexplode("products").alias("product_index", "product"))
        .withColumns(
            {
                "departure_ts": flight_time(flight["departureDate"]),
                "arrival_ts": flight_time(flight["arrivalDate"]),
            }
        )
        .select("*", posexplode("passengers").alias("passenger_index", "passenger"))
    )
    return legs.select(
        "event_id",
        (col("passenger_index") + 1).alias("passenger_position"),
        (col("product_index") + 1).alias("product_position"),
        "event_ts",
        "passenger.uci",
        "passenger.age",
        col("passenger.passengerType").alias("passenger_type"),
        col("product.bookingStatus").alias("booking_status"),
        flight["operatingAirline"].alias("operating_airline"),
        flight["originAirport"].alias("origin_airport"),
        flight["destinationAirport"].alias("destination_airport"),
        "departure_ts",
        "arrival_ts",
    )


def _read_inbox_lines(spark: SparkSession, folder: Location | None) -> DataFrame:
    if folder:
        return read_lines(folder)
    return spark.createDataFrame([], StructType(schemas.BOOKING_LINE.fields[1:]))


def _batch_file_names(spark: SparkSession, batch: Location | None) -> DataFrame:
    file_names = pa.array(list_deliveries(batch) if batch else [], pa.string())
    return spark.createDataFrame(pa.table({"file_name": file_names}))


def _finalize_committed_batch(
    metadata: CommitMetadata, file_manifest: Table, inbox: Location, archive: Location
) -> None:
    """Add the last committed batch's files to the manifest and archive them, if not already done."""
    if metadata.get("receipt") != file_manifest.marks.get("receipt"):
        now = convert_timezone(None, lit("UTC"), localtimestamp())
        file_names = _batch_file_names(
            inbox.spark, find_committed_batch(inbox, metadata)
        )
        file_manifest.append(
            file_names.withColumn("archived_at", now), {"receipt": metadata["receipt"]}
        )
    archive_batch(inbox, metadata, archive)
