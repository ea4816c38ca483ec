"""Shared report logic: market and period filters, and per-booking status aggregation.

A *booking* is one identified passenger on one flight. It is a *trip* if its latest status is
CONFIRMED.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from travel_mart.functions.statuses import ADULT, CHILD, CONFIRMED, has_latest_status
from travel_mart.functions.times import timestamp_literal
from travel_mart.operators.skew import (
    HotKeys,
    join_repartitioned,
    join_unique,
    small_side,
)
from travel_mart.warehouse import BOOKING_KEY

PASSENGER_DETAILS = ("uci", "passenger_type", "age")


@dataclass(frozen=True)
class Market:
    """The flights that one airline operates out of one country."""

    origin_country: str
    airline: str

    def __str__(self) -> str:
        return f"{self.airline}-{self.origin_country}"

    def select(self, flights: DataFrame) -> DataFrame:
        return flights.filter(self.holds())

    def holds(self) -> Column:
        return self.departs_here() & (col("operating_airline") == self.airline)

    def departs_here(self) -> Column:
        return col("origin_country") == self.origin_country


HOME_MARKET = Market(origin_country="Netherlands", airline="KL")


@dataclass(frozen=True)
class Period:
    """A date range for filtering booking events.

    The range ends at 00:00 on ``end`` (inclusive), or covers that full day if ``whole_end_day`` is set.
    """

    start: date
    end: date
    whole_end_day: bool = False

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def of(
        cls,
        start: date | str | None,
        end: date | str | None,
        whole_end_day: bool = False,
    ) -> "Period | None":
        """Build a period from two yyyy-MM-dd dates, or return None if either is missing."""
        if start is None or end is None:
            return None
        return cls(
            date.fromisoformat(str(start)), date.fromisoformat(str(end)), whole_end_day
        )

    def holds(self) -> Column:
        event_ts = col("event_ts")
        if self.whole_end_day:
            return (event_ts >= timestamp_literal(self.start)) & (
                event_ts < timestamp_literal(self.end + timedelta(days=1))
            )
        return event_ts.between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def from_start(self, history: DataFrame) -> DataFrame:
        """Filter out days before ``start``, which cannot hold the latest row of an in-period booking."""
        return history.filter(col("event_day") >= self.start)


def probe_hot_keys(statuses: DataFrame) -> HotKeys:
    """Create a hot key probe to share across joins and aggregations by flight, passenger and booking."""
    return HotKeys(statuses, ["flight_id"], ["uci"], BOOKING_KEY)


def aggregate_per_booking(
    history: DataFrame,
    flights: DataFrame,
    hot_keys: HotKeys | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate the status rows of each booking on the given flights, in one shuffle.

    The result has ``uci``, every column of ``flights`` and the aggregates, so prune ``flights`` to
    ``flight_id`` and the required columns first. A larger history increases the task count rather
    than the task size; in that case, a hot booking key requires a second shuffle.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return join_unique(
        history.filter(col("uci").isNotNull()),
        flights,
        "flight_id",
        then=lambda df: df.groupBy("uci", *flights.columns).agg(*agg_exprs),
        hot_keys=hot_keys or probe_hot_keys(history),
        grouped_by=BOOKING_KEY,
    )


def trips(
    history: DataFrame,
    flights: DataFrame,
    period: Period | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the confirmed bookings on the given flights, with their latest ``event_ts``.

    If a period is given, only bookings whose latest event falls within it are returned.
    """
    filtered_history = period.from_start(history) if period else history
    bookings = aggregate_per_booking(
        filtered_history,
        flights,
        hot_keys,
        confirmed=has_latest_status(CONFIRMED),
        event_ts=F.max("event_ts"),
    )
    confirmed = bookings.filter("confirmed").drop("confirmed")
    return confirmed.filter(period.holds()) if period else confirmed


def travellers(
    trip_rows: DataFrame,
    passengers: DataFrame,
    groups: Sequence[str],
    sized_by: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Return one row per stored passenger and group, with their type, age and number of ``trips``.

    Trips are pre-aggregated so that a hot ``uci`` does not skew the join. The join's partition count
    is based on ``sized_by`` (the trips' source history) if given, and on ``passengers`` otherwise.
    """
    trip_counts = trip_rows.groupBy("uci", *groups).agg(count("*").alias("trips"))
    details = passengers.select(*PASSENGER_DETAILS)
    return join_repartitioned(
        trip_counts, details, ["uci"], "inner", sized_by or passengers
    )


def with_passengers(
    trip_rows: DataFrame,
    passengers: DataFrame,
    groups: Sequence[str],
    sized_by: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join passenger details to trips for use in additive aggregates.

    Unlike :func:`travellers`, this may return several rows per passenger and group, which avoids
    the shuffles when the passenger table is small enough to broadcast.
    """
    broadcast_details = small_side(passengers.select(*PASSENGER_DETAILS))
    if broadcast_details is None:
        return travellers(trip_rows, passengers, groups, sized_by)
    return trip_rows.select("uci", *groups, lit(1).alias("trips")).join(
        broadcast_details, "uci"
    )


def demography_measures(trip_count: Column) -> dict[str, Column]:
    """Return a passenger's contribution to each additive measure used by :func:`demography`."""
    passenger_type = col("passenger_type")
    age = col("age").cast("long")
    return {
        "number_of_passengers": trip_count,
        "number_of_adults": when(passenger_type == ADULT, trip_count).otherwise(0),
        "number_of_children": when(passenger_type == CHILD, trip_count).otherwise(0),
        "total_age": coalesce(age, lit(0)) * trip_count,
        "trips_with_age": when(age.isNotNull(), trip_count).otherwise(0),
    }


def demography_sums() -> list[Column]:
    """Return additive aggregate expressions over the output of :func:`travellers`."""
    return [
        F.sum(expr).alias(name)
        for name, expr in demography_measures(col("trips")).items()
    ]


def demography() -> list[Column]:
    """Return the published measures: passenger, adult and child counts, and average age."""
    count_columns = ["number_of_passengers", "number_of_adults", "number_of_children"]
    average_age = F.round(try_divide("total_age", "trips_with_age"), 2)
    return [*map(col, count_columns), average_age.alias("average_age")]
