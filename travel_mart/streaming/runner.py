"""Helpers for running streaming queries that write to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from travel_mart.session import preferring
from travel_mart.sources.booking_json import extract_feed_records
from travel_mart.sources.table import CommitMetadata, Table
from travel_mart.warehouse import Warehouse

# Store state on executor disks instead of the JVM heap, and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge duplicate rows before the shuffle even if their arrival times differ.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch and the trigger interval, such as ``"1 minute"``.

    Without an interval, the query processes all available data and stops.
    """

    max_files: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_feed_stream(warehouse: Warehouse, pace: TriggerConfig) -> DataFrame:
    """Read the live feed's records as a streaming DataFrame."""
    return extract_feed_records(warehouse.stream("booking_events", pace.max_files))


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_handler: Callable[[DataFrame, CommitMetadata], None],
    pace: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler(batch_df, commit_metadata)`` for each micro-batch until the query stops.

    After a failure, the last batch is replayed with the same metadata. A non-idempotent handler
    must check :func:`is_batch_applied` first and commit the metadata with its write. If the stream
    has never received data, the handler gets one empty batch so that its tables are created.
    """
    checkpoint_dir = warehouse.checkpoint_folder(stream_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, {stream_name: f"{query_id}:{batch_id}"})

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with preferring(warehouse.spark, _get_state_store_config(warehouse.spark)):
        query = writer.start(checkpointLocation=checkpoint_dir.uri)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not (checkpoint_dir / "offsets").names():
        batch_handler(
            warehouse.spark.createDataFrame([], stream_df.schema),
            {stream_name: "empty"},
        )


def is_batch_applied(table: Table, commit_metadata: CommitMetadata) -> bool:
    return all(
        table.marks.get(writer) == batch_id
        for writer, batch_id in commit_metadata.items()
    )


def make_upsert_handler(
    warehouse: Warehouse, table_name: str
) -> Callable[[DataFrame, CommitMetadata], None]:
    """Return an idempotent handler that upserts each batch into a keyed table."""

    def upsert_batch(batch_df: DataFrame, _: CommitMetadata) -> None:
        table = warehouse.table(table_name)
        table.append(batch_df)
        table.tidy()

    return upsert_batch


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings.

    Spark never coalesces stateful partitions, so local mode uses one shuffle partition per core.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return STATE_SETTINGS
    return {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
    }
