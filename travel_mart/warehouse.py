"""Warehouse layout: all tables and reports under one base directory, local or on a cluster.

::

    landing/      <name>.parquet from upstream systems: the live feed, raw lines, tables to import
    staging/      the latest delivery, split into passengers, flights and bookings
    normalized/   all data loaded so far
    derived/      results persisted for reuse by jobs and SQL users
    reporting/    CSV reports
    checkpoints/  streaming query checkpoints
"""

import re
from collections.abc import Mapping, Sequence
from copy import copy
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from travel_mart import schemas
from travel_mart.scratch import new_scratch_folder
from travel_mart.sources.catalog import read_catalog_table
from travel_mart.sources.files import Location
from travel_mart.sources.inbox import MAX_FILE_AGE
from travel_mart.sources.table import TableLayout, Table, read_plain_parquet

BOOKING_KEY = ("uci", "flight_id")
LAYERS = ("landing", "staging", "normalized", "derived", "reporting")

_LATEST_PER_BOOKING = TableLayout("derived", key=BOOKING_KEY, sorted_by="flight_month")
_REPLACED_PER_BATCH = TableLayout("derived", transient=True)

TABLES = {
    # Written by upstream systems: raw CSV and JSON lines, and live feed messages.
    "airport_lines": TableLayout("landing", schemas.AIRPORT_LINE),
    "booking_lines": TableLayout("landing", schemas.BOOKING_LINE),
    "booking_events": TableLayout("landing", schemas.FEED_MESSAGE),
    # The latest delivery, ready to be merged.
    "staged_passengers": TableLayout("staging", schemas.PASSENGER),
    "staged_flights": TableLayout("staging", schemas.STAGED_FLIGHT),
    "staged_bookings": TableLayout("staging", schemas.BOOKING),
    # Accepted and rejected raw lines from the latest validation run.
    "booking_records": TableLayout("staging"),
    "rejected_lines": TableLayout("staging"),
    # All invalid lines found by the batch runs and the file stream.
    "quarantine": TableLayout("staging"),
    "stream_quarantine": TableLayout("staging"),
    # The valid records of every file ingested so far, and the names of those files.
    "ingested_records": TableLayout("staging"),
    "archived_files": TableLayout("staging", schemas.ARCHIVED_FILE),
    # All data loaded so far. flight_bookings is the status history and by far the largest table.
    "airports": TableLayout("normalized", schemas.AIRPORT),
    "flights": TableLayout("normalized", schemas.FLIGHT, key=("flight_id",)),
    "passengers": TableLayout("normalized", schemas.PASSENGER, key=("uci",)),
    "flight_bookings": TableLayout("normalized", schemas.BOOKING, by_day=True),
    "archived_bookings": TableLayout("normalized"),
    # Maintained by batch jobs: report input rows, daily sketches and running counts.
    "confirmed_trips": TableLayout("derived"),
    "daily_booker_sketches": TableLayout("derived"),
    "latest_statuses": _LATEST_PER_BOOKING,
    "flight_months": TableLayout("derived"),
    "confirmed_per_flight": _REPLACED_PER_BATCH,
    "confirmed_per_country": _REPLACED_PER_BATCH,
    # Streaming job outputs.
    "feed_bookings": TableLayout("derived", by_day=True),
    "feed_statuses": TableLayout("derived", key=BOOKING_KEY),
    "feed_delays": _REPLACED_PER_BATCH,
    "late_messages": TableLayout("derived"),
    "daily_country_counts": TableLayout(
        "derived", key=("event_day", "destination_country")
    ),
    "closed_day_counts": TableLayout(
        "derived", key=("event_day", "destination_country")
    ),
    "top_country_per_day": _REPLACED_PER_BATCH,
    # State that streaming jobs use to deduplicate events and retract counts.
    "counted_events": TableLayout("derived", by_day=True),
    "top_country_bookings": _LATEST_PER_BOOKING,
    "top_country_totals": _REPLACED_PER_BATCH,
    "season_report_bookings": _LATEST_PER_BOOKING,
    "season_report_totals": _REPLACED_PER_BATCH,
    "report_totals": _REPLACED_PER_BATCH,
    # Latest feed entry per flight and passenger, so late messages cannot overwrite newer data.
    "newest_sent_flights": TableLayout("derived", key=("flight_id",)),
    "newest_sent_passengers": TableLayout("derived", key=("uci",)),
    # Pending statuses that streaming jobs buffer until their flight and passenger are loaded.
    "daily_counts_waiting": _REPLACED_PER_BATCH,
    "season_report_waiting": _REPLACED_PER_BATCH,
}


class Warehouse:
    """Provides access to the tables under a base directory.

    A table that is not stored yet falls back to ``<name>.parquet`` in the landing directory, which
    is treated as read-only.
    """

    def __init__(
        self, spark: SparkSession, base: object, landing: object | None = None
    ):
        self.spark = spark
        self.base = Location(spark, base)
        self.landing = (
            self.base / "landing" if landing is None else Location(spark, landing)
        )
        self.is_scratch = False
        self.catalog_names: Mapping[str, str] = {}
        self.variant = ""

    @classmethod
    def at(cls, spark: SparkSession, location: "Place") -> "Warehouse":
        """Open a warehouse from its base directory or from an export.

        An export is a directory of ``<table>.parquet`` files with no warehouse layers. It is
        read-only: jobs write to a scratch warehouse that lasts until the application exits.
        """
        if isinstance(location, Warehouse):
            return location
        base_dir = Location(spark, location)
        if base_dir.holds_any(
            f"{name}.parquet" for name in TABLES
        ) and not base_dir.holds_any(LAYERS):
            return cls(spark, new_scratch_folder(spark), landing=location)._changed(
                is_scratch=True
            )
        return cls(spark, location)

    def lasting(self) -> "Warehouse":
        """Return this warehouse, or raise ``ValueError`` if it is a scratch warehouse.

        Jobs that consume their input need persistent storage to avoid data loss.
        """
        if self.is_scratch:
            raise ValueError(
                f"{self.landing} is an export; what is loaded into it would be lost"
            )
        return self

    def with_catalog(self, **qualified_names: str) -> "Warehouse":
        """Return a copy that reads the given tables directly from the session's catalogs."""
        return self._changed(catalog_names={**self.catalog_names, **qualified_names})

    def for_parameters(self, values: Sequence, defaults: Sequence) -> "Warehouse":
        """Return a copy namespaced by the parameter values that a job's state depends on.

        Non-default values add a suffix to derived table, checkpoint and report names, so that
        jobs for different markets can run side by side.
        """
        label = "-".join(map(str, values))
        suffix = f"-{re.sub(r'[^A-Za-z0-9-]', '_', label)}-{crc32(label.encode()):08x}"
        return self._changed(variant="" if list(values) == list(defaults) else suffix)

    def table(self, name: str) -> Table:
        """Open a table for writes or versioned reads."""
        if name in self.catalog_names:
            raise ValueError(
                f"{self.catalog_names[name]} belongs to a catalog and is only read"
            )
        table = self.stored(name)
        if not table.number and self._is_landed(name):
            table.adopt(self.landed(name))
        return table

    def stored(self, name: str) -> Table:
        """Open a table without importing files from the landing directory."""
        if name not in TABLES:
            raise ValueError(
                f"no table is called {name}; there are {', '.join(TABLES)}"
            )
        layout = TABLES[name]
        suffix = self.variant if layout.layer == "derived" else ""
        return Table(self.base / layout.layer / f"{name}{suffix}", layout)

    def landed(self, name: str) -> Location:
        return self.landing / f"{name}.parquet"

    def has(self, name: str) -> bool:
        return (
            name in self.catalog_names
            or self.stored(name).exists
            or self._is_landed(name)
        )

    def read(self, name: str) -> DataFrame:
        if name in self.catalog_names:
            return read_catalog_table(
                self.spark, self.catalog_names[name], TABLES[name]
            )
        table = self.stored(name)
        if not table.exists and self._is_landed(name):
            return read_plain_parquet(self.landed(name), table.layout)
        return table.read()

    def stream(self, name: str, max_files: int) -> DataFrame:
        """Read a table's landing files as a streaming DataFrame."""
        return (
            self._follower(max_files)
            .schema(TABLES[name].schema)
            .parquet(self._pattern(name))
        )

    def stream_files(self, names: Sequence[str], max_files: int) -> DataFrame:
        """Stream the paths of these tables' commit and landing files without reading their contents.

        Each row has a ``path``. For landing files, ``landed_for`` holds the table name.
        """
        sources = {
            f"{self.stored(name).folder.pattern}/{{versions}}": "" for name in names
        }
        sources |= {self._pattern(name): name for name in names}
        reader = (
            self._follower(max_files).format("binaryFile").schema(schemas.BINARY_FILE)
        )
        file_streams = [
            reader.load(pattern).select("path", lit(name).alias("landed_for"))
            for pattern, name in sources.items()
        ]
        return reduce(DataFrame.union, file_streams)

    def register_views(self, *names: str) -> None:
        """Register temporary views for the named tables, or for all existing tables by default."""
        for name in names or filter(self.has, TABLES):
            self.read(name).createOrReplaceTempView(name)

    def report_file(self, name: str) -> Location:
        return self.base / "reporting" / f"{name}{self.variant}.csv"

    def checkpoint_folder(self, name: str) -> Location:
        return self.base / "checkpoints" / f"{name}{self.variant}"

    def _changed(self, **overrides: object) -> "Warehouse":
        clone = copy(self)
        vars(clone).update(overrides)
        return clone

    def _follower(self, max_files: int) -> DataStreamReader:
        return self.spark.readStream.options(
            maxFilesPerTrigger=max_files,
            maxFileAge=MAX_FILE_AGE,
            recursiveFileLookup=True,
        )

    def _pattern(self, name: str) -> str:
        """Return a glob pattern for the table's landing path.

        Streaming file sources reject a single file or a missing path, but accept a matching glob.
        """
        return f"{self.landing.pattern}/{{{name}.parquet}}"

    def _is_landed(self, name: str) -> bool:
        return TABLES[name].schema is not None and self.landed(name).exists()


WarehouseLike = Warehouse | Location | str
