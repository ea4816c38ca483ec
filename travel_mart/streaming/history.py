"""Stream changes from the stored booking status history in commit order.

A table's data directories also contain uncommitted rows, rolled-back rows and duplicates written by
compaction. The stream therefore tracks the table's version manifests instead, and reads only the
rows that each commit adds.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from travel_mart import schemas
from travel_mart.sources.files import Location
from travel_mart.sources.table import CommitMetadata, Table
from travel_mart.streaming.runner import TriggerConfig, run_stream
from travel_mart.warehouse import Warehouse

HISTORY = "flight_bookings"
POSITION = "history_version"


class HistoryChange(NamedTuple):
    """Status rows to process. If ``whole`` is true, they are a full snapshot replacing all earlier rows."""

    rows: DataFrame
    whole: bool
    marks: CommitMetadata


def follow_history(
    warehouse: Warehouse,
    stream_name: str,
    lookup_tables: Sequence[str],
    handler: Callable[[DataFrame, bool], DataFrame],
    pace: TriggerConfig,
) -> None:
    """Call ``handler(df, is_full_snapshot)`` whenever the history or one of ``lookup_tables`` changes.

    The handler must ignore duplicates of rows it has already processed. It returns the rows it
    cannot match yet, which are stored in the ``<stream_name>_waiting`` table and retried with every
    later batch. That write comes last in each batch and also commits the history read offset.
    """

    def process_batch(files_df: DataFrame, _: CommitMetadata) -> None:
        # Safe to collect: the trigger config limits the number of files per micro-batch.
        landed_paths = [
            row.path for row in files_df.collect() if row.landed_for == HISTORY
        ]
        pending_table = warehouse.table(f"{stream_name}_waiting")
        change = _read_history_change(
            warehouse, pending_table.marks.get(POSITION), landed_paths
        )
        batch_df = (
            change.rows
            if change.whole
            else change.rows.unionByName(pending_table.read())
        )
        unmatched_df = handler(batch_df, change.whole)
        pending_table.replace(
            unmatched_df.select(*schemas.BOOKING.names).distinct(), change.marks
        )

    files_df = warehouse.stream_files([HISTORY, *lookup_tables], pace.max_files)
    run_stream(files_df, warehouse, f"{stream_name}_commits", process_batch, pace)


def read_or_empty(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a lookup table, or return an empty DataFrame if it has not been loaded yet."""
    if warehouse.has(table_name):
        return warehouse.read(table_name)
    return warehouse.spark.createDataFrame(
        [], warehouse.stored(table_name).layout.schema
    ).limit(0)


def _read_history_change(
    warehouse: Warehouse, offset: int | None, landed_paths: list[str]
) -> HistoryChange:
    history = warehouse.stored(HISTORY)
    columns = schemas.BOOKING.names
    metadata = {POSITION: history.number}
    # Skip the commit that registers the landed files, since it changes no rows.
    if offset == 0 and history.number and _includes_landed_files(warehouse, history, 1):
        offset = 1
    if offset is None or not history.only_grew(offset):
        df = history.read() if history.exists else read_or_empty(warehouse, HISTORY)
        return HistoryChange(df.select(*columns), True, metadata)

    df = warehouse.spark.createDataFrame([], schemas.BOOKING).limit(0)
    if offset < history.number:
        df = history.read_appended(offset).select(*columns)
    if landed_paths and _includes_landed_files(warehouse, history, offset):
        escaped_paths = [
            Location(warehouse.spark, path).pattern for path in landed_paths
        ]
        if not _includes_landed_files(warehouse, history, history.number):
            # Reload in full: a compaction has merged an unknown number of files not yet streamed.
            return HistoryChange(history.read().select(*columns), True, metadata)
        df = df.union(
            warehouse.spark.read.schema(schemas.BOOKING).parquet(*escaped_paths)
        )
    return HistoryChange(df, False, metadata)


def _includes_landed_files(
    warehouse: Warehouse, history: Table, version_number: int
) -> bool:
    """Return whether the given history version includes the files in the landing directory."""
    version = history.version(version_number)
    return (
        not version.fields or warehouse.landed(HISTORY).absolute().uri in version.parts
    )
