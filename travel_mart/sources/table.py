"""Versioned tables on plain Parquet, with atomic commits.

Each write goes to a new directory, a *part*, and becomes visible only once a small version manifest
references it. An interrupted write therefore has no effect, and earlier versions stay readable::

    <table>/data/part=<id>/[event_day=<day>/]*.parquet
    <table>/versions/<number>.json

A run deletes only the parts it wrote. Cleaning up parts from earlier runs is left to the operator.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from itertools import islice, takewhile
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DateType, StructField, StructType

from travel_mart.operators.merge import upsert
from travel_mart.operators.picking import greatest_per_key
from travel_mart.operators.skew import estimate_size_bytes
from travel_mart.session import preferring
from travel_mart.sources.files import Location

MAX_PARTS = 6
PART_PREFIX = "part="
MIN_TASK_BYTES = 8 * 1024 * 1024
MAX_TASK_BYTES = 256 * 1024 * 1024

CommitMetadata = Mapping[str, Any]

log = logging.getLogger(__name__)
_written_in_this_run: defaultdict[str, dict[str, Location]] = defaultdict(dict)


@dataclass(frozen=True)
class TableLayout:
    """Storage configuration for a table.

    With a ``key``, appends are upserts on that key. With ``by_day``, data is partitioned by
    ``event_day``, the UTC date of ``event_ts``. ``sorted_by`` sorts each file by a column, which
    enables data skipping for filters on it. A ``transient`` table is overwritten after every
    batch, and only its last two versions stay readable.
    """

    layer: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    by_day: bool = False
    sorted_by: str | None = None
    transient: bool = False


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``marks`` records the last batch committed by each writer."""

    number: int = 0
    id: str = ""
    action: str = ""
    made_at: str = ""
    parts: list[str] = field(default_factory=list)
    fields: list[dict] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table handle that sees the snapshot it was opened at, plus its own commits.

    Concurrency is optimistic: if another job has committed in the meantime, the next commit raises
    ``FileExistsError``.
    """

    def __init__(self, folder: Location, layout: TableLayout):
        self.folder = folder
        self.layout = layout
        self.current = self.version(self._latest_number())

    @property
    def exists(self) -> bool:
        return bool(self.current.fields)

    @property
    def number(self) -> int:
        return self.current.number

    @property
    def marks(self) -> CommitMetadata:
        return self.current.marks

    def version(self, version_number: int) -> Version:
        if version_number == 0:
            return Version()
        return Version(**json.loads(self._version_file(version_number).read_text()))

    def versions(self) -> Iterator[Version]:
        """Iterate over all versions, newest first."""
        return (
            self.version(version_number) for version_number in range(self.number, 0, -1)
        )

    def versions_after(self, version_id: str | None) -> list[Version]:
        """Return the versions committed after ``version_id``, oldest first."""
        return list(
            takewhile(lambda version: version.id != version_id, self.versions())
        )[::-1]

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the current one."""
        version = (
            self.current if version_number is None else self.version(version_number)
        )
        if not version.fields:
            raise FileNotFoundError(f"no table at {self.folder}")
        return self._combine(version.parts, version.fields)

    def read_appended(self, since: int) -> DataFrame:
        """Read the rows appended after the given version, without merging them by key."""
        parts = [
            version.parts[-1]
            for version in self._after(since)
            if version.action == "append"
        ]
        return self._scan(parts, self.current.fields) if parts else self.read().limit(0)

    def only_grew(self, since: int) -> bool:
        """Return whether :meth:`read_appended` covers every change after the given version."""
        return {version.action for version in self._after(since)} <= {
            "append",
            "note",
            "compact",
        }

    def adopt(self, source: Location) -> None:
        """Register existing Parquet files as the table's data, without copying or modifying them."""
        fields = self.layout.schema.jsonValue()["fields"]
        self._commit("adopt", [source.absolute().uri], fields)

    def replace(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        part, fields, _ = self._write(rows)
        self._commit("replace", [part], fields, metadata)
        if self.layout.transient:
            self._free(keep_versions=2)

    def clear(self) -> None:
        """Truncate the table and delete the parts written by this run."""
        if self.current.parts:
            self._commit("clear", [], self.current.fields)
            self.free_earlier_versions()

    def free_earlier_versions(self) -> None:
        """Delete the parts written by this run that the current version does not reference."""
        self._free(keep_versions=1)

    def append(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append rows, which must be unique per key.

        New columns are added to the schema, and missing columns read as null. Existing files are
        not rewritten, so the cost scales with the batch size rather than the table size.
        """
        part, fields, row_count = self._write(rows)
        fields = _merge_schemas(self.current.fields, fields)
        if row_count or not self.exists:
            self._commit("append", [*self.current.parts, part], fields, metadata)
            return
        _written_in_this_run[self.folder.uri].pop(part).remove()
        if metadata or fields != self.current.fields:
            self._commit("note", self.current.parts, fields, metadata)

    def restore(self, version_number: int) -> None:
        """Roll the data back to an earlier version. Rolled-back batches still count as processed."""
        target_version = self.version(version_number)
        if not all(self._part(name).exists() for name in target_version.parts):
            raise FileNotFoundError(
                f"the files of version {version_number} of {self.folder} are gone"
            )
        self._commit("restore", target_version.parts, target_version.fields)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest ``keep`` parts into one. The table's rows are unchanged."""
        parts = self.current.parts
        fields = self.current.fields
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.folder}")
        part, _, _ = self._write(self._combine(parts[keep:], fields))
        self._commit("compact", [*parts[:keep], part], fields)

    def tidy(self) -> None:
        """Compact above ``MAX_PARTS`` parts, skipping old parts larger than all newer ones combined."""
        if len(self.current.parts) > MAX_PARTS:
            sizes = [self._part(name).total_size() for name in self.current.parts]
            small_part_indices = (
                i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
            )
            self.compact(keep=next(small_part_indices, len(sizes) - 2))

    def unused_folders(self, keep_versions: int) -> list[Location]:
        """Return the parts not referenced by the latest versions, including those of aborted writes."""
        referenced_parts = self._used_parts(keep_versions)
        data_dir = self.folder / "data"
        return [
            data_dir / name for name in data_dir.names() if name not in referenced_parts
        ]

    def _after(self, version_number: int) -> Iterator[Version]:
        return map(self.version, range(version_number + 1, self.number + 1))

    def _free(self, keep_versions: int) -> None:
        """Delete the parts written by this run that the latest versions do not reference."""
        written_parts = _written_in_this_run[self.folder.uri]
        for part in written_parts.keys() - self._used_parts(keep_versions):
            written_parts.pop(part).remove()

    def _used_parts(self, keep_versions: int) -> set[str]:
        return {
            part
            for version in islice(self.versions(), keep_versions)
            for part in version.parts
        }

    def _write(self, rows: DataFrame) -> tuple[str, list[dict], int]:
        part = f"{PART_PREFIX}p{uuid.uuid4().hex}"
        observation = Observation()
        count_expr = count("*").alias("rows")
        if self.layout.by_day:
            # Rebalance by day to avoid small files while still splitting days too large for one task.
            rebalanced_df = (
                with_event_day(rows)
                .hint("rebalance", "event_day")
                .observe(observation, count_expr)
            )
            sorted_df = rebalanced_df.sortWithinPartitions("event_day", "event_ts")
            with preferring(rows.sparkSession, _day_write_settings(rows)):
                sorted_df.write.partitionBy("event_day").parquet(self._part(part).uri)
            rows = rows.drop("event_day")
        else:
            observed_df = rows.observe(observation, count_expr)
            if self.layout.sorted_by:
                observed_df = observed_df.sortWithinPartitions(self.layout.sorted_by)
            observed_df.write.parquet(self._part(part).uri)
        _written_in_this_run[self.folder.uri][part] = self._part(part)
        log.info("%s: wrote %d rows", self.folder, observation.get["rows"])
        return (
            part,
            rows.schema.toNullable().jsonValue()["fields"],
            observation.get["rows"],
        )

    def _commit(
        self,
        action: str,
        parts: list[str],
        fields: list[dict],
        metadata: CommitMetadata | None = None,
    ) -> None:
        metadata = {**self.marks, **(metadata or {})}
        now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        version = Version(
            self.number + 1, uuid.uuid4().hex, action, now, parts, fields, metadata
        )
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        self.current = version
        log.info("%s: version %d (%s)", self.folder, version.number, action)

    def _combine(self, parts: Sequence[str], fields: list[dict]) -> DataFrame:
        key_columns = self.layout.key
        if not key_columns or len(parts) < 2:
            return self._scan(parts, fields)
        base_df, *delta_dfs = [self._scan([part], fields) for part in parts]
        updates_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            sequenced_dfs = [
                df.select(lit(i).alias("_layer"), "*") for i, df in enumerate(delta_dfs)
            ]
            updates_df = greatest_per_key(
                reduce(DataFrame.union, sequenced_dfs), key_columns
            ).drop("_layer")
        return upsert(base_df, updates_df, key_columns)

    def _scan(self, parts: Sequence[str], fields: list[dict]) -> DataFrame:
        layout = replace(self.layout, schema=StructType.fromJson({"fields": fields}))
        managed_paths = [
            self._part(name).pattern for name in parts if name.startswith(PART_PREFIX)
        ]
        external_locations = [
            self._part(name) for name in parts if not name.startswith(PART_PREFIX)
        ]
        dfs = [read_plain_parquet(source, layout) for source in external_locations]
        if managed_paths or not external_locations:
            dfs.append(self._scan_own(managed_paths, layout))
        return reduce(DataFrame.union, dfs)

    def _scan_own(self, paths: Sequence[str], layout: TableLayout) -> DataFrame:
        spark = self.folder.spark
        partition_fields = (
            [StructField("event_day", DateType())] if layout.by_day else []
        )
        schema = StructType(layout.schema.fields + partition_fields)
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).option(
            "basePath", (self.folder / "data").uri
        )
        # Partition discovery would use one task per directory; one task per core is enough.
        parallelism = str(spark.sparkContext.defaultParallelism)
        with preferring(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return reader.parquet(*paths).select(*schema.names)

    def _part(self, name: str) -> Location:
        if name.startswith(PART_PREFIX):
            return self.folder / "data" / name
        return Location(self.folder.spark, name)

    def _version_file(self, version_number: int) -> Location:
        return self.folder / "versions" / f"{version_number:09d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(version_number: int) -> bool:
            return not self._version_file(version_number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def with_event_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_day", col("event_ts").cast("date"))


def read_plain_parquet(source: Location, layout: TableLayout) -> DataFrame:
    """Read external Parquet files with the same columns as a stored table with this layout."""
    df = source.spark.read.schema(layout.schema).parquet(source.pattern)
    df = df.select(*layout.schema.names)
    return with_event_day(df) if layout.by_day else df


def _day_write_settings(rows: DataFrame) -> dict[str, str]:
    """Return AQE settings that favor large files but split days exceeding one core's share of the data.

    For small batches the cost of opening a file per day dominates, so they also use all cores.
    """
    bytes_per_core = (
        estimate_size_bytes(rows) // rows.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }


def _merge_schemas(
    existing_fields: list[dict], incoming_fields: list[dict]
) -> list[dict]:
    existing_types = {column["name"]: column["type"] for column in existing_fields}
    for column in incoming_fields:
        if existing_types.get(column["name"], column["type"]) != column["type"]:
            raise TypeError(
                f"column {column['name']} is stored as {existing_types[column['name']]}"
            )
    return existing_fields + [
        column for column in incoming_fields if column["name"] not in existing_types
    ]
