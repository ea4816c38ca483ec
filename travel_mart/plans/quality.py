"""Data quality checks for the input data and the assumptions behind the reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    forall,
    inline,
    lit,
    size,
    sort_array,
    struct,
    trim,
    upper,
    when,
    zip_with,
)

from travel_mart.functions.flights import KEY_FIELDS
from travel_mart.functions.statuses import ADULT, CHILD, CONFIRMED, STATUSES
from travel_mart.functions.times import flight_time
from travel_mart.operators.json_fields import count_fields
from travel_mart.operators.skew import (
    broadcast_if_tiny,
    join_lookup,
    prefilter_by_keys,
    small_side,
)
from travel_mart.plans.airports import ROLES
from travel_mart.plans.history import latest_statuses
from travel_mart.plans.records import explode_products
from travel_mart.plans.staging import read_feed, read_raw_lines
from travel_mart.plans.trips import HOME_MARKET, Market, probe_hot_keys
from travel_mart.warehouse import BOOKING_KEY, WarehouseLike, Warehouse


def booking_schema_drift(
    spark: SparkSession, location: WarehouseLike, inbox: object | None = None
) -> DataFrame:
    """Profile every field and JSON type in the raw lines, including fields not in any schema.

    ``first_file`` is the file in which a new field or type change first appeared.
    """
    return count_fields(read_raw_lines(Warehouse.at(spark, location), inbox))


def input_rules() -> dict[str, Column]:
    """Return the documented validation rules as predicates that are true for valid records."""

    def is_iata_code(code: Column) -> Column:
        return code.rlike(r"^[A-Z]{3}\z")

    def arrives_after_departure(departure: Column, arrival: Column) -> Column:
        return flight_time(arrival) > flight_time(departure)

    def for_all(values: Column | str, predicate=lambda x: x) -> Column:
        all_valid = forall(values, lambda value: coalesce(predicate(value), lit(False)))
        return coalesce(all_valid, lit(True))

    flight_path = "products.flight"
    return {
        "event_time": col("event_ts").isNotNull(),
        "no_passengers": array_size("passengers.uci") > 0,
        "no_products": array_size("products.bookingStatus") > 0,
        "uci": for_all("passengers.uci", lambda uci: uci != ""),
        "passenger_type": for_all(
            "passengers.passengerType", lambda value: value.isin(ADULT, CHILD)
        ),
        "booking_status": for_all(
            "products.bookingStatus", lambda status: status.isin(*STATUSES)
        ),
        "airport_code": for_all(f"{flight_path}.originAirport", is_iata_code)
        & for_all(f"{flight_path}.destinationAirport", is_iata_code),
        "flight_times": for_all(
            zip_with(
                f"{flight_path}.departureDate",
                f"{flight_path}.arrivalDate",
                arrives_after_departure,
            )
        ),
    }


def validate_booking_events(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Count the feed events that violate each of the :func:`input_rules` in a single pass."""
    rules = input_rules()
    failure_counts = [
        count_if(~is_valid.eqNullSafe(True)).alias(name)
        for name, is_valid in rules.items()
    ]
    events = read_feed(Warehouse.at(spark, location))
    counts = events.agg(count("*").alias("checked_events"), *failure_counts)
    per_rule = counts.unpivot(
        "checked_events", list(rules), "rule_name", "failed_events"
    )
    return per_rule.select("rule_name", "failed_events", "checked_events")


def unmatched_airports(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Find airport codes in stored flights that do not match exactly one complete airport record.

    Each row includes the ``problem`` and the number of affected flights and booking status rows.
    """
    warehouse = Warehouse.at(spark, location)
    is_incomplete = col("country").isNull() | col("utc_offset").isNull()
    airport_lookup = (
        warehouse.read("airports")
        .groupBy(col("iata").alias("airport_code"))
        .agg(count("*").alias("airports"), bool_or(is_incomplete).alias("incomplete"))
    )
    endpoints = [
        struct(
            lit(role).alias("airport_role"),
            col(f"{role}_airport").alias("airport_code"),
        )
        for role in ROLES
    ]
    problem = (
        when(col("airport_code").isNull(), "no_code")
        .when(col("airports").isNull(), "unknown")
        .when(col("airports") > 1, "ambiguous")
        .when(col("incomplete"), "incomplete")
    )
    affected_flights = (
        warehouse.read("flights")
        .select("flight_id", inline(array(*endpoints)))
        .join(broadcast_if_tiny(airport_lookup), "airport_code", "left")
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )
    history = prefilter_by_keys(
        warehouse.read("flight_bookings"), affected_flights, ["flight_id"]
    )
    return (
        affected_flights.join(history.groupBy("flight_id").count(), "flight_id", "left")
        .groupBy("airport_role", "airport_code", "problem")
        .agg(
            count("*").alias("flight_count"),
            coalesce(F.sum("count"), lit(0)).alias("booking_rows"),
        )
    )


def orphan_bookings(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Find bookings that the reports drop because their passenger or flight record is missing."""
    warehouse = Warehouse.at(spark, location)
    history = warehouse.read("flight_bookings")
    lookups = {
        "uci": warehouse.read("passengers").select(
            "uci", lit(True).alias("has_passenger")
        ),
        "flight_id": warehouse.read("flights").select(
            "flight_id", lit(True).alias("has_flight")
        ),
    }
    aggregates = [
        count("*").alias("booking_rows"),
        F.max("event_ts").alias("last_event_ts"),
    ]

    # With small lookups, join first so only orphans are shuffled; otherwise aggregate first.
    passengers, flights = map(small_side, lookups.values())
    if passengers is not None and flights is not None:
        joined = history.join(passengers, "uci", "left").join(
            flights, "flight_id", "left"
        )
        bookings = joined.groupBy(*BOOKING_KEY, "has_passenger", "has_flight").agg(
            *aggregates
        )
    else:
        bookings = history.groupBy(*BOOKING_KEY).agg(*aggregates)
        hot_keys = probe_hot_keys(history)
        for key, lookup in lookups.items():
            bookings = join_lookup(bookings, lookup, key, "left", sized_by=hot_keys)
    return bookings.select(
        *BOOKING_KEY,
        col("has_passenger").isNull().alias("passenger_missing"),
        col("has_flight").isNull().alias("flight_missing"),
        "booking_rows",
        "last_event_ts",
    ).filter("passenger_missing OR flight_missing")


def report_reconciliation(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Count all bookings by outcome: included in the reports, or the first exclusion reason.

    The ``counted`` outcome matches the reports' passenger total. The other rows show how many
    bookings are excluded, including those lost to missing data or misspelled statuses.
    """
    warehouse = Warehouse.at(spark, location)
    status = col("booking_status")
    flights = warehouse.read("flights").select(
        "flight_id",
        col("operating_airline").eqNullSafe(market.airline).alias("own_airline"),
        market.departs_here().alias("departs_here"),
    )
    passengers = warehouse.read("passengers").select("uci", lit(True).alias("stored"))
    outcome = (
        when(col("own_airline").isNull(), "flight_missing")
        .when(~(col("own_airline") & col("departs_here")), "other_market")
        .when(col("departs_here").isNull(), "origin_unknown")
        .when(~upper(trim(status)).eqNullSafe(CONFIRMED), "not_confirmed")
        .when(status != CONFIRMED, "status_misspelt")
        .when(col("stored").isNull(), "passenger_missing")
        .otherwise("counted")
    )
    history = warehouse.read("flight_bookings")
    bookings = latest_statuses(history)
    hot_keys = probe_hot_keys(history)
    for key, lookup in {"flight_id": flights, "uci": passengers}.items():
        bookings = join_lookup(bookings, lookup, key, "left", sized_by=hot_keys)
    return bookings.groupBy(outcome.alias("outcome")).agg(count("*").alias("bookings"))


def flight_key_conflicts(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Find flight keys in the feed that map to multiple flight numbers or key field combinations.

    Entries are pre-aggregated by variant, so the final aggregation sees only a few rows per key.
    """
    flight_number_col = "operatingFlightNumber"
    entries = explode_products(
        read_feed(Warehouse.at(spark, location)), flight_number_col
    )
    key_stats = (
        entries.groupBy("flight_id", *KEY_FIELDS, flight_number_col)
        .count()
        .groupBy("flight_id")
        .agg(
            size(collect_set(struct(*KEY_FIELDS)))
            .cast("long")
            .alias("field_combinations"),
            sort_array(collect_set(flight_number_col)).alias("flight_numbers"),
            F.sum("count").alias("product_entries"),
        )
    )
    return key_stats.filter(
        (col("field_combinations") > 1) | (size("flight_numbers") > 1)
    )


def ambiguous_latest_status(spark: SparkSession, location: WarehouseLike) -> DataFrame:
    """Find bookings with multiple statuses at their latest timestamp, which require a tie-breaker.

    Each booking is first aggregated to one row per status to bound the window partition size.
    """
    history = (
        Warehouse.at(spark, location)
        .read("flight_bookings")
        .filter(col("uci").isNotNull())
    )
    latest_per_status = history.groupBy(*BOOKING_KEY, "booking_status").agg(
        F.max("event_ts").alias("event_ts")
    )
    booking_window = Window.partitionBy(*BOOKING_KEY)
    latest = latest_per_status.withColumns(
        {
            "latest_ts": F.max("event_ts").over(booking_window),
            "kinds": count("*").over(booking_window),
        }
    ).filter(col("event_ts").eqNullSafe(col("latest_ts")) & (col("kinds") > 1))
    return (
        latest.groupBy(*BOOKING_KEY, "event_ts")
        .agg(sort_array(collect_list("booking_status")).alias("statuses"))
        .filter(size("statuses") > 1)
        .withColumn("involves_confirmed", array_contains("statuses", CONFIRMED))
    )
