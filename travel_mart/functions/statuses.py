"""Booking statuses and the ordering that determines a booking's latest row.

The latest row has the greatest ``event_ts``, with null timestamps treated as oldest. Ties are broken
by ``booking_status`` in ascending byte order with nulls last, so CANCELLED takes precedence over
CONFIRMED and the result is independent of row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from travel_mart.functions.times import epoch_microseconds, timestamp_literal

# The statuses and passenger types expected from upstream producers.
CONFIRMED = "CONFIRMED"
CANCELLED = "CANCELLED"
WAITINGLIST = "WAITINGLIST"
ONREQUEST = "ONREQUEST"
STATUSES = (CONFIRMED, CANCELLED, WAITINGLIST, ONREQUEST, "SEATAVAILABLE", "UNACCEPTED")
ADULT, CHILD = "ADT", "CHD"

_MIN_EVENT_TIME = "-290000-01-01"


def has_status(*statuses: str) -> Column:
    """Return whether ``booking_status`` exactly matches one of ``statuses``; false if it is null."""
    return coalesce(col("booking_status").isin(*statuses), lit(False))


def latest_first() -> list[Column]:
    """Return ascending sort keys that order a booking's latest row first."""
    status = col("booking_status")
    return [-epoch_microseconds(_event_time()), status.isNull(), status]


def has_latest_status(status: str, among: Column | None = None) -> Column:
    """Return an aggregate that checks whether a booking's latest row has ``status``.

    If ``among`` is given, only rows matching that predicate are considered. Using three fixed-width
    max aggregates avoids a sort and allows hash aggregation with partial aggregation before the shuffle.
    """
    event_ts = _event_time() if among is None else when(among, _event_time())
    latest_match_ts = F.max(when(col("booking_status") == status, event_ts))
    latest_higher_priority_ts = F.max(when(col("booking_status") < status, event_ts))
    is_latest = (
        latest_match_ts == F.max(event_ts)
    ) & ~latest_higher_priority_ts.eqNullSafe(latest_match_ts)
    return coalesce(is_latest, lit(False))


def first_confirmation_time() -> Column:
    """Return an aggregate for a booking's earliest confirmation time, regardless of later statuses."""
    return F.min(when(has_status(CONFIRMED), col("event_ts")))


def _event_time() -> Column:
    return coalesce(col("event_ts"), timestamp_literal(_MIN_EVENT_TIME))
