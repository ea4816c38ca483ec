"""Load the airports table and enrich flights with airport countries and local times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from travel_mart import schemas
from travel_mart.functions import times
from travel_mart.operators.merge import changed_column_names
from travel_mart.operators.picking import least_per_key, nulls_last
from travel_mart.operators.skew import broadcast_if_tiny
from travel_mart.scratch import materialize
from travel_mart.sources.airport_csv import parse_airports, read_airports
from travel_mart.sources.files import Location
from travel_mart.sources.inbox import archive_batch, batch_commit_metadata, claim_batch
from travel_mart.warehouse import WarehouseLike, Warehouse

ROLES = ("origin", "destination")


def build_airport_lookup(airports: DataFrame) -> DataFrame:
    """Deduplicate airports by IATA code, keeping the lowest ID, to prevent join fan-out."""
    with_iata = airports.filter(col("iata").isNotNull()).select(
        "iata", "airport_id", "country", "utc_offset", "tz", "latitude", "longitude"
    )
    deduplicated = least_per_key(
        with_iata, ["iata"], nulls_last("airport_id", "country", "utc_offset")
    )
    return deduplicated.withColumn("tz", times.time_zone_or_null(col("tz")))


def join_airport_columns(
    rows: DataFrame, airports: DataFrame, role: str, *columns: str
) -> DataFrame:
    """Look up ``<role>_airport`` and add each ``<role>_<column>``, null for unknown airports."""
    join_key = f"{role}_airport"
    lookup = build_airport_lookup(airports).select(
        col("iata").alias(join_key),
        *[col(name).alias(f"{role}_{name}") for name in columns],
    )
    return rows.join(broadcast_if_tiny(lookup), join_key, "left").select(
        *rows.columns, *lookup.columns[1:]
    )


def with_airport_details(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the country and UTC offset of the origin and destination airports."""
    for role in ROLES:
        flights = join_airport_columns(flights, airports, role, "country", "utc_offset")
    return flights


def load_airports(
    spark: SparkSession, location: WarehouseLike, inbox: object, archive: object
) -> bool:
    """Overwrite the airports table with the CSV files in the inbox, then archive them.

    A missing or empty batch leaves the table unchanged. Returns whether it was overwritten.
    """
    table = Warehouse.at(spark, location).lasting().table("airports")
    inbox = Location(spark, inbox)
    archive = Location(spark, archive) / "airports"
    archive_batch(inbox, table.marks, archive)
    if not (batch := claim_batch(inbox)):
        return False
    incoming = read_airports(spark, [batch.pattern])
    if incoming.isEmpty():
        archive_batch(inbox, batch_commit_metadata(batch), archive)
        return False
    table.replace(incoming, batch_commit_metadata(batch))
    archive_batch(inbox, table.marks, archive)
    return True


def refresh_flight_airports(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Update stale countries and UTC offsets on stored flights from the current airports table.

    Only changed flights are written. Returns them with their new values and previous countries.
    """
    warehouse = Warehouse.at(spark, location)
    flights = warehouse.table("flights")
    airport_cols = schemas.FLIGHT_AIRPORT_DETAILS.names
    stored = flights.read().withColumnsRenamed(
        {name: f"old_{name}" for name in airport_cols}
    )
    has_changed = ~struct(*airport_cols).eqNullSafe(
        struct(*[f"old_{name}" for name in airport_cols])
    )
    updates = materialize(
        with_airport_details(stored, warehouse.read("airports")).filter(has_changed)
    )
    flights.append(updates.drop(*[f"old_{name}" for name in airport_cols]))
    flights.tidy()
    return updates.select(
        "flight_id", *airport_cols, "old_origin_country", "old_destination_country"
    )


def flight_local_times(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Return each flight's local departure time by whole-hour offset, exact offset and time zone.

    The reports use the whole-hour offset. Where ``zone_day_of_week`` differs from ``day_of_week``,
    daylight saving time or a fractional offset moves the flight to another day.
    """
    warehouse = Warehouse.at(spark, location)
    flights = join_airport_columns(
        warehouse.read("flights"), warehouse.read("airports"), "origin", "tz"
    )
    departure = col("departure_ts")
    offset = col("origin_utc_offset")
    local_times = flights.select(
        "flight_id",
        times.plus_whole_hours(departure, offset).alias("whole_hour_time"),
        times.plus_offset(departure, offset).alias("offset_time"),
        times.to_local_time(departure, col("origin_tz")).alias("zone_time"),
    )
    return local_times.withColumns(
        {
            "day_of_week": times.day_of_week(col("whole_hour_time")),
            "season": times.season(col("whole_hour_time")),
            "zone_day_of_week": times.day_of_week(col("zone_time")),
        }
    )


def airport_edition_changes(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Compare the new snapshot in ``airport_lines`` with the airports table before loading it.

    Returns one row per IATA code that is added or removed or whose country, offset or time zone
    changes, with the number of stored departures and arrivals at that airport.
    """
    warehouse = Warehouse.at(spark, location)
    compare_cols = ("country", "tz", "utc_offset")

    def build_snapshot(airports: DataFrame, alias: str) -> DataFrame:
        return build_airport_lookup(airports).select(
            "iata", struct(*compare_cols).alias(alias)
        )

    old, new = col("old"), col("new")
    incoming = build_snapshot(parse_airports(warehouse.read("airport_lines")), "new")
    snapshots = build_snapshot(warehouse.read("airports"), "old").join(
        incoming, "iata", "full"
    )
    airport_code = explode(array("origin_airport", "destination_airport")).alias("iata")
    flight_counts = (
        warehouse.read("flights").select(airport_code).groupBy("iata").count()
    )
    return (
        snapshots.filter(~old.eqNullSafe(new))
        .join(flight_counts, "iata", "left")
        .select(
            col("iata").alias("airport_code"),
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            changed_column_names(
                {name: (old[name], new[name]) for name in compare_cols}
            ).alias("differs_in"),
            coalesce("count", lit(0)).alias("flight_ends"),
        )
    )
