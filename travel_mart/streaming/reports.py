"""Streaming reports that update incrementally as bookings arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    make_dt_interval,
    make_interval,
    struct,
    timestamp_micros,
)

from travel_mart import schemas
from travel_mart.functions import times
from travel_mart.functions.flights import flight_month
from travel_mart.functions.statuses import CANCELLED, CONFIRMED, has_status
from travel_mart.operators.picking import least_per_key
from travel_mart.operators.skew import join_lookup, prefilter_by_keys
from travel_mart.operators.tally import IncrementalAggregate
from travel_mart.plans import records
from travel_mart.plans.airports import ROLES, join_airport_columns
from travel_mart.plans.loads import (
    collect_event_days,
    filter_by_days,
    find_new_status_rows,
)
from travel_mart.plans.reports import (
    CALENDAR_GROUPS,
    COUNTRY,
    calendar_columns,
    local_departure,
    publish_report,
)
from travel_mart.plans.trips import (
    HOME_MARKET,
    PASSENGER_DETAILS,
    Market,
    demography,
    demography_measures,
)
from travel_mart.scratch import materialize
from travel_mart.sources import booking_json
from travel_mart.sources.table import CommitMetadata, with_event_day
from travel_mart.streaming.history import follow_history, read_or_empty
from travel_mart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed_stream,
    run_stream,
    make_upsert_handler,
)
from travel_mart.warehouse import WarehouseLike, Warehouse

LIVE_SEASON_REPORT = "live_passengers_by_country_weekday_season"


def stream_daily_country_counts(
    spark: SparkSession,
    location: WarehouseLike,
    market: Market = HOME_MARKET,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally count distinct status events in the history per day and destination country.

    Each batch appends its new events to ``counted_events`` and recomputes only the affected days,
    so a late row corrects its event day. Rows stay pending until their flight is loaded. Replacing
    or restoring the history triggers a full refresh.
    """
    warehouse = Warehouse.at(spark, location).for_parameters([market], [HOME_MARKET])

    def update_counts(batch_df: DataFrame, full_refresh: bool) -> DataFrame:
        events_table = warehouse.table("counted_events")
        counts_table = warehouse.table("daily_country_counts")
        if full_refresh and events_table.exists:
            events_table.restore(0)
        valid_df = batch_df.dropna(subset=["uci", "event_ts"])
        with_flights_df = materialize(_join_market_flights(valid_df, warehouse, market))
        matched_df = with_flights_df.filter("has_flight").select(
            *schemas.BOOKING.names, COUNTRY
        )
        events_table.append(find_new_status_rows(events_table, matched_df))
        affected_df = (
            events_table.read()
            if full_refresh
            else filter_by_days(events_table.read(), collect_event_days(matched_df))
        )
        publish_counts = counts_table.replace if full_refresh else counts_table.append
        publish_counts(
            affected_df.groupBy("event_day", COUNTRY).agg(*_activity_aggregates())
        )
        events_table.tidy()
        counts_table.tidy()
        return with_flights_df.filter("NOT has_flight")

    follow_history(warehouse, "daily_counts", ["flights"], update_counts, pace)
    return warehouse.read("daily_country_counts")


def stream_closed_day_counts(
    spark: SparkSession,
    location: WarehouseLike,
    grace_hours: int = 24,
    market: Market = HOME_MARKET,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish each day's final status event counts per country once, when the day closes.

    A day closes when a feed message from any market arrives ``grace_hours`` after the day ends.
    Only messages arriving after that are dropped. A future-dated message counts on its event day
    and does not close any day. The watermark evicts a day's state on publication, so only open
    days remain in state. Open days are excluded from the result. Duplicate events count once.
    """
    warehouse = Warehouse.at(spark, location).for_parameters(
        [market, grace_hours], [HOME_MARKET, 24]
    )
    received_at = col("received_at")
    event_day = times.truncate_to_day(col("event_ts"))
    record = struct(*booking_json.RECORD_COLUMNS)
    feed_df = (
        read_feed_stream(warehouse, pace)
        .withColumn("arrived", timestamp_micros(times.epoch_microseconds(received_at)))
        .withWatermark("arrived", "0 seconds")
        # The generator blocks predicate pushdown, so every message advances the watermark.
        .select("arrived", "received_at", inline(array(record)))
    )
    closes_at = event_day.cast("timestamp_ntz") + make_dt_interval(
        hours=lit(24 + grace_hours)
    )
    seconds_until_close = (
        times.microseconds_between(received_at, closes_at).cast("decimal(20)")
        / 1_000_000
    )
    # Each event opens a session window that ends when its day closes, so duplicates merge into one
    # session and all events for a day are emitted in the same batch.
    session_window = F.session_window(
        "arrived", make_interval(secs=seconds_until_close)
    )
    grouped_events = _market_bookings(
        feed_df, warehouse, market, "arrived", "received_at"
    ).groupBy(session_window, *schemas.BOOKING.names, COUNTRY)
    upsert_batch = make_upsert_handler(warehouse, "closed_day_counts")

    def publish_closed_days(
        batch_df: DataFrame, commit_metadata: CommitMetadata
    ) -> None:
        upsert_batch(
            with_event_day(batch_df)
            .groupBy("event_day", COUNTRY)
            .agg(*_activity_aggregates()),
            commit_metadata,
        )

    run_stream(
        grouped_events.count(), warehouse, "closed_days", publish_closed_days, pace
    )
    return warehouse.read("closed_day_counts")


def stream_top_country(
    spark: SparkSession,
    location: WarehouseLike,
    market: Market = HOME_MARKET,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each day's most booked destination country in ``top_country_per_day``.

    A booking counts on the day of its latest event if that event is a confirmation. A later change
    retracts it from the day it was previously counted on.
    """
    warehouse = Warehouse.at(spark, location).for_parameters([market], [HOME_MARKET])

    def update_top_country(batch_df: DataFrame, _: CommitMetadata) -> None:
        aggregate = IncrementalAggregate(
            latest=warehouse.table("top_country_bookings"),
            totals=warehouse.table("top_country_totals"),
            groups=["event_day", COUNTRY],
            measures={"number_of_passengers": lit(1)},
            describe=with_event_day,
        )
        aggregate.apply(batch_df)
        top_country_df = least_per_key(
            aggregate.totals.read(), ["event_day"], [-col("number_of_passengers")]
        )
        warehouse.table("top_country_per_day").replace(top_country_df)

    timestamped_df = read_feed_stream(warehouse, pace).filter(
        col("event_ts").isNotNull()
    )
    month = flight_month(
        *[times.flight_time(col(name)) for name in ("departure_ts", "arrival_ts")]
    )
    bookings_df = _market_bookings(
        timestamped_df, warehouse, market, month.alias("flight_month")
    )
    run_stream(
        bookings_df.filter(col(COUNTRY).isNotNull()),
        warehouse,
        "top_country",
        update_top_country,
        pace,
    )
    return warehouse.read("top_country_per_day")


def stream_season_report(
    spark: SparkSession,
    location: WarehouseLike,
    market: Market = HOME_MARKET,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Republish the report by country, weekday and season after each batch of statuses.

    A booking uses the flight and passenger details as of its latest event, and stays pending until
    both are loaded. Replacing or restoring the history triggers a full refresh.
    """
    warehouse = Warehouse.at(spark, location).for_parameters([market], [HOME_MARKET])
    month = flight_month(col("departure_ts"), col("arrival_ts")).alias("flight_month")

    def update_report(batch_df: DataFrame, full_refresh: bool) -> DataFrame:
        aggregate = IncrementalAggregate(
            latest=warehouse.table("season_report_bookings"),
            totals=warehouse.table("season_report_totals"),
            groups=CALENDAR_GROUPS,
            measures=demography_measures(lit(1)),
        )
        if full_refresh:
            aggregate.reset()
        valid_df = batch_df.filter(col("uci").isNotNull())
        with_flights_df = _join_market_flights(
            valid_df, warehouse, market, *calendar_columns(local_departure()), month
        )
        passengers_df = prefilter_by_keys(
            read_or_empty(warehouse, "passengers"), valid_df, ["uci"]
        )
        lookup_df = passengers_df.select(
            *PASSENGER_DETAILS, lit(True).alias("has_passenger")
        )
        enriched_df = materialize(
            join_lookup(with_flights_df, lookup_df, "uci", "left", sized_by=valid_df)
        )
        is_complete = col("has_flight") & col("has_passenger").isNotNull()
        aggregate.apply(
            enriched_df.filter(is_complete).drop("has_flight", "has_passenger")
        )
        publish_report(
            warehouse, LIVE_SEASON_REPORT, aggregate.totals.read(), CALENDAR_GROUPS
        )
        return enriched_df.filter(~is_complete)

    follow_history(
        warehouse, "season_report", ["flights", "passengers"], update_report, pace
    )
    return warehouse.read("season_report_totals").select(
        *CALENDAR_GROUPS, *demography()
    )


def _join_market_flights(
    statuses_df: DataFrame,
    warehouse: Warehouse,
    market: Market,
    *flight_columns: Column,
) -> DataFrame:
    """Left-join flight details to status rows, keeping rows for in-market or unknown flights."""
    flights_df = prefilter_by_keys(
        read_or_empty(warehouse, "flights"), statuses_df, ["flight_id"]
    )
    in_market = market.holds().eqNullSafe(True).alias("in_market")
    lookup_df = flights_df.select("flight_id", in_market, COUNTRY, *flight_columns)
    return (
        join_lookup(statuses_df, lookup_df, "flight_id", "left", sized_by=statuses_df)
        .filter("in_market IS NOT FALSE")
        .withColumn("has_flight", col("in_market").isNotNull())
        .drop("in_market")
    )


def _market_bookings(
    feed_df: DataFrame,
    warehouse: Warehouse,
    market: Market,
    *extra_columns: Column | str,
) -> DataFrame:
    """Extract in-market status rows with a non-null ``uci`` and add their destination country."""
    products_df = records.explode_products(feed_df).withColumnsRenamed(
        records.FLIGHT_COLUMNS
    )
    for role in ROLES:
        products_df = join_airport_columns(
            products_df, warehouse.read("airports"), role, "country"
        )
    bookings_df = records.explode_by_passenger(market.select(products_df)).filter(
        col("uci").isNotNull()
    )
    return bookings_df.select(*schemas.BOOKING.names, COUNTRY, *extra_columns)


def _activity_aggregates() -> list[Column]:
    return [
        count("*").alias("status_events"),
        count_if(has_status(CONFIRMED)).alias("confirmations"),
        count_if(has_status(CANCELLED)).alias("cancellations"),
    ]
