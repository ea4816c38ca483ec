"""Claim, read and archive the deliveries in an inbox directory.

A delivery is a top-level inbox entry: a file or a directory of part files. Producers write to a
name starting with ``_`` or ``.`` and rename the delivery once it is complete.

A job first moves pending deliveries into a hidden batch directory in the inbox, with one rename per
delivery. That directory is then the unit of work: Spark lists and reads it, a commit references it,
and a single rename archives it, regardless of how many files it contains.
"""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, replace, url_decode

from travel_mart.sources.files import Location
from travel_mart.sources.table import CommitMetadata

BATCH_PREFIX = "_batch-"
# By default, a file stream skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

log = logging.getLogger(__name__)


def list_deliveries(source_dir: Location) -> list[str]:
    """Return the names of the fully written deliveries in an inbox or batch directory."""
    visible_names = [
        name for name in source_dir.names() if not name.startswith(("_", "."))
    ]
    return [name for name in visible_names if not name.endswith("._COPYING_")]


def claim_batch(inbox: Location) -> Location | None:
    """Claim pending deliveries and return the batch directory, or None if there is nothing to process.

    An unfinished batch from an interrupted job is resumed and newer deliveries are added to it.
    Deliveries whose names collide with one already in the batch are deferred to the next batch. Call
    :func:`archive_batch` first, so that an already committed batch is not reprocessed.
    """
    unfinished_batches = [
        name for name in inbox.names() if name.startswith(BATCH_PREFIX)
    ]
    new_batch_name = (
        f"{BATCH_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    batch_dir = inbox / (
        unfinished_batches[0] if unfinished_batches else new_batch_name
    )
    claimed = set(list_deliveries(batch_dir))
    if pending := set(list_deliveries(inbox)) - claimed:
        batch_dir.make_folder()
        inbox.move_entries(pending, batch_dir)
    log.info("%s: %d deliveries taken", inbox, len(claimed | pending))
    return batch_dir if claimed or pending else None


def batch_commit_metadata(batch_dir: Location) -> CommitMetadata:
    """Return the metadata that marks a batch as processed, to commit with its final write."""
    return {"receipt": batch_dir.uri.rpartition(f"/{BATCH_PREFIX}")[2]}


def find_committed_batch(inbox: Location, metadata: CommitMetadata) -> Location | None:
    """Return the directory of the last committed batch, or None if it has been archived."""
    batch_dir = inbox / f"{BATCH_PREFIX}{metadata.get('receipt')}"
    return batch_dir if batch_dir.exists() else None


def archive_batch(
    inbox: Location, metadata: CommitMetadata, archive_dir: Location
) -> None:
    """Move the last committed batch to the archive. This operation is idempotent."""
    if batch_dir := find_committed_batch(inbox, metadata):
        archive_dir.make_folder()
        batch_dir.move_to(archive_dir / metadata["receipt"])
        log.info("%s: archived", batch_dir)


def read_lines(source_dir: Location) -> DataFrame:
    """Read an inbox or batch directory as ``file_name`` and ``body``, one row per line."""
    lines_df = source_dir.spark.read.text(source_dir.pattern, recursiveFileLookup=True)
    return lines_df.select(
        _delivery_name(source_dir).alias("file_name"), col("value").alias("body")
    )


def stream_lines(inbox: Location, max_files: int) -> DataFrame:
    """Stream the inbox's lines as ``file_name`` and ``body``, reading each file once."""
    reader = inbox.spark.readStream.option("maxFilesPerTrigger", max_files)
    lines_df = reader.option("maxFileAge", MAX_FILE_AGE).text(
        inbox.uri, recursiveFileLookup=True
    )
    return lines_df.select(
        _delivery_name(inbox).alias("file_name"), col("value").alias("body")
    )


def _delivery_name(inbox: Location) -> Column:
    delivery_pattern = rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{inbox.depth}}}/([^/]+)"
    encoded_name = regexp_extract("_metadata.file_path", delivery_pattern, 1)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))
