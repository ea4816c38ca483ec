"""Streaming ingestion jobs that keep warehouse tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from travel_mart.functions.times import HOUR, truncate_to_day, elapsed, event_time
from travel_mart.plans import records
from travel_mart.plans.history import latest_statuses
from travel_mart.plans.loads import find_new_status_rows
from travel_mart.scratch import cached
from travel_mart.sources import booking_json
from travel_mart.sources.files import Location
from travel_mart.sources.inbox import stream_lines
from travel_mart.sources.table import CommitMetadata
from travel_mart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed_stream,
    run_stream,
    is_batch_applied,
    make_upsert_handler,
)
from travel_mart.warehouse import WarehouseLike, Warehouse


def stream_load_bookings(
    spark: SparkSession,
    location: WarehouseLike,
    inbox: object,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream JSON Lines files into the status history and return the appended rows.

    Invalid lines go to ``stream_quarantine``. Rows are deduplicated against the history table, so
    the stream is stateless and accepts arbitrarily late data.
    """
    warehouse = Warehouse.at(spark, location)
    start_version = warehouse.table("flight_bookings").number

    def load_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        history = warehouse.table("flight_bookings")
        quarantine = warehouse.table("stream_quarantine")
        with cached(booking_json.parse_lines(batch_df)) as parsed_df:
            bookings_df = records.extract_booking_rows(
                booking_json.get_accepted_records(parsed_df)
            )
            history.append(find_new_status_rows(history, bookings_df))
            if not is_batch_applied(quarantine, commit_metadata):
                quarantine.append(
                    booking_json.get_rejected_lines(parsed_df), commit_metadata
                )
        history.tidy()
        quarantine.tidy()

    lines_df = stream_lines(Location(spark, inbox), pace.max_files)
    run_stream(lines_df, warehouse, "load_bookings", load_batch, pace)
    return (
        warehouse.table("flight_bookings")
        .read_appended(since=start_version)
        .drop("event_day")
    )


def stream_dedupe_bookings(
    spark: SparkSession, location: WarehouseLike, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate the feed's timestamped status rows and append them to ``feed_bookings``.

    Duplicates can arrive months later, beyond any practical watermark, so each batch is checked
    against the stored rows for its event days instead.
    """
    warehouse = Warehouse.at(spark, location)

    def append_new_rows(batch_df: DataFrame, _: CommitMetadata) -> None:
        table = warehouse.table("feed_bookings")
        with cached(batch_df):
            table.append(find_new_status_rows(table, batch_df))
        table.tidy()

    timestamped_df = read_feed_stream(warehouse, pace).filter(
        col("event_ts").isNotNull()
    )
    run_stream(
        records.extract_booking_rows(timestamped_df),
        warehouse,
        "dedupe_bookings",
        append_new_rows,
        pace,
    )
    return warehouse.read("feed_bookings").drop("event_day")


def stream_latest_status(
    spark: SparkSession, location: WarehouseLike, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest status per passenger and flight into ``feed_statuses``.

    The latest row per booking is held in streaming state, so a batch writes only the affected
    bookings and a late message never overwrites a newer status.
    """
    warehouse = Warehouse.at(spark, location)
    latest_df = latest_statuses(
        records.extract_booking_rows(read_feed_stream(warehouse, pace))
    )
    upsert_batch = make_upsert_handler(warehouse, "feed_statuses")
    run_stream(
        latest_df, warehouse, "latest_status", upsert_batch, pace, output_mode="update"
    )
    return warehouse.read("feed_statuses")


def stream_upsert_passengers(
    spark: SparkSession, location: WarehouseLike, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert passengers from the feed and return the ``passengers`` table.

    The latest entry per passenger is held in streaming state, so a late message never overwrites
    newer details even though the table has no timestamp column.
    """
    warehouse = Warehouse.at(spark, location)
    passengers_df = records.explode_passengers(read_feed_stream(warehouse, pace))
    latest_df = records.get_latest_passengers(
        passengers_df.filter(col("uci").isNotNull())
    )
    upsert_batch = make_upsert_handler(warehouse, "passengers")
    run_stream(
        latest_df,
        warehouse,
        "upsert_passengers",
        upsert_batch,
        pace,
        output_mode="update",
    )
    return warehouse.read("passengers")


def stream_late_events(
    spark: SparkSession,
    location: WarehouseLike,
    late_after_hours: float = 24,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count feed messages that are late or have no event time, per arrival day.

    These messages are stored in full in ``late_messages`` so that reported days can be corrected.
    """
    warehouse = Warehouse.at(spark, location)
    delay = col("delay_seconds")
    is_late = delay > late_after_hours * HOUR
    is_missing_timestamp = delay.isNull()
    count_conditions = {
        "messages": lit(True),
        "late_messages": is_late,
        "untimed_messages": is_missing_timestamp,
    }

    def record_delays(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        late_table = warehouse.table("late_messages")
        delays_table = warehouse.table("feed_delays")
        if not is_batch_applied(late_table, commit_metadata):
            late_table.append(
                batch_df.filter(is_late | is_missing_timestamp), commit_metadata
            )
            late_table.tidy()
        if is_batch_applied(delays_table, commit_metadata):
            return
        daily_stats_df = batch_df.groupBy(
            truncate_to_day(col("received_at")).alias("received_day")
        ).agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.max(delay).alias("max_delay_seconds"),
        )
        if delays_table.exists:
            daily_stats_df = (
                daily_stats_df.union(delays_table.read())
                .groupBy("received_day")
                .agg(
                    *[F.sum(name).alias(name) for name in count_conditions],
                    F.max("max_delay_seconds").alias("max_delay_seconds"),
                )
            )
        delays_table.replace(daily_stats_df, commit_metadata)

    messages_df = warehouse.stream("booking_events", pace.max_files)
    sent_at = event_time(col("event_time"))
    with_delay_df = messages_df.withColumn(
        "delay_seconds", elapsed(sent_at, col("received_at"))
    )
    run_stream(with_delay_df, warehouse, "late_events", record_delays, pace)
    return warehouse.read("feed_delays")
