"""Incrementally maintained aggregates over the latest status of each booking."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from travel_mart.functions.statuses import CONFIRMED, has_status, latest_first
from travel_mart.operators.picking import least_per_key
from travel_mart.operators.skew import prefilter_by_keys
from travel_mart.scratch import cached
from travel_mart.sources.table import CommitMetadata, Table


@dataclass
class IncrementalAggregate:
    """Sums of ``measures`` per ``groups`` over the bookings whose latest status is CONFIRMED.

    ``latest`` is a keyed table with each booking's latest row. Each batch adds the contributions of
    its upserted rows and retracts those of the rows they replace, so the status history is never
    rescanned. Group and measure values are stored on each row, which keeps retractions exact even
    if flights or passengers change in the meantime. Applying a batch is idempotent.

    The first measure must be the booking count: a group is dropped when it reaches zero.
    ``describe`` enriches a batch's latest rows with the group and measure columns.

    Enriched rows have a numeric ``flight_month`` that never changes for a flight. ``latest`` is
    sorted by it, so a batch reads only the months of its own flights and skips all others.
    """

    latest: Table
    totals: Table
    groups: Sequence[str]
    measures: Mapping[str, Column]
    describe: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def apply(
        self, statuses: DataFrame, commit_metadata: CommitMetadata | None = None
    ) -> None:
        """Apply a batch of rows with a non-null key, a ``booking_status`` and an ``event_ts``."""
        # The totals are committed last, so roll back any batch that failed before that commit.
        committed_version = (
            self.totals.marks["latest_version"] if self.totals.exists else 0
        )
        if self.latest.number != committed_version:
            self.latest.restore(committed_version)

        start_version = self.latest.number
        incoming = self.describe(
            least_per_key(statuses, self.latest.layout.key, latest_first())
        )
        if self.latest.exists:
            with cached(incoming):
                self.latest.append(self._winners(incoming))
        else:
            null_struct = when(lit(False), struct(*self._values(incoming)))
            self.latest.append(incoming.withColumn("replaced", null_struct))

        amounts = self._amounts(self.latest.read_appended(since=start_version))
        if self.totals.exists:
            amounts = amounts.unionByName(self.totals.read())
        new_totals = (
            amounts.groupBy(*self.groups).sum(*self.measures).toDF(*amounts.columns)
        )
        self.latest.tidy()
        self.totals.replace(
            new_totals.filter(col(next(iter(self.measures))) > 0),
            {**(commit_metadata or {}), "latest_version": self.latest.number},
        )

    def reset(self) -> None:
        """Reset the aggregate, discarding all applied batches."""
        if self.totals.exists:
            self.totals.restore(0)

    def _winners(self, incoming: DataFrame) -> DataFrame:
        """Return incoming rows that are new or supersede a stored row, with the row they replace."""
        key = list(self.latest.layout.key)
        rank = struct(*latest_first())
        # Safe to collect: the number of distinct calendar months is small.
        months = sorted(
            month for (month,) in incoming.select("flight_month").distinct().collect()
        )
        candidates = self.latest.read().filter(_in_months(months))
        stored = prefilter_by_keys(candidates, incoming, ["flight_id"]).select(
            *key,
            rank.alias("stored_rank"),
            struct(*self._values(incoming)).alias("replaced"),
        )
        is_newer = col("replaced").isNull() | (rank < col("stored_rank"))
        return incoming.join(stored, key, "left").filter(is_newer).drop("stored_rank")

    def _values(self, rows: DataFrame) -> list[str]:
        return [name for name in rows.columns if name not in self.latest.layout.key]

    def _amounts(self, changes: DataFrame) -> DataFrame:
        """Return signed measure deltas that add each upserted row and retract the row it replaced."""
        value_cols = self._values(changes.drop("replaced"))
        addition = struct(lit(1).alias("sign"), *value_cols)
        retraction = struct(
            lit(-1).alias("sign"), *[f"replaced.{name}" for name in value_cols]
        )
        signed_rows = changes.select(
            *self.latest.layout.key, inline(array(addition, retraction))
        )
        sign = col("sign").cast("long")
        deltas = [(sign * value).alias(name) for name, value in self.measures.items()]
        return signed_rows.filter(has_status(CONFIRMED)).select(*self.groups, *deltas)


def _in_months(months: list[int]) -> Column:
    """Build a month filter from ranges, which unlike a long IN list allow Parquet page skipping."""
    runs = [
        list(run)
        for _, run in groupby(enumerate(months), lambda pair: pair[1] - pair[0])
    ]
    ranges = [f"flight_month BETWEEN {run[0][1]} AND {run[-1][1]}" for run in runs]
    return expr(" OR ".join(ranges) or "false")
