"""Timestamp parsing, time zone conversion, date parts and durations.

All expressions work on ``timestamp_ntz``, ignore the session time zone and return null instead of
failing on invalid input.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    dayofweek,
    expr,
    lit,
    make_dt_interval,
    trunc,
    try_add,
    when,
    year,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Inclusive month range per season, regardless of hemisphere. All other months are Winter.
SEASON_MONTHS = {"Spring": (3, 5), "Summer": (6, 8), "Autumn": (9, 11)}
WINTER = "Winter"

_ISO_DATETIME_PREFIX = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def event_time(text: Column) -> Column:
    """Parse exactly ``2025-01-08T07:50:05.545Z``; other forms and impossible times are null."""
    return _parse_timestamp(text, _ISO_DATETIME_PREFIX + r"\.\d{3}Z\z")


def flight_time(text: Column) -> Column:
    """Parse exactly ``2025-04-25T09:30:00Z``; other forms and impossible times are null."""
    return _parse_timestamp(text, _ISO_DATETIME_PREFIX + r"Z\z")


def timestamp_literal(value: date | datetime | str) -> Column:
    """Return a UTC timestamp literal. Dates are interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def plus_whole_hours(time: Column, utc_offset: Column) -> Column:
    """Add a UTC offset truncated toward zero to whole hours: 5.5 adds 5 and -3.5 adds -3."""
    return try_add(time, make_dt_interval(hours=utc_offset.try_cast("int")))


def plus_offset(time: Column, utc_offset: Column) -> Column:
    """Convert to local standard time by adding the UTC offset, rounded to the nearest minute."""
    return try_add(
        time, make_dt_interval(mins=F.round(utc_offset * 60).try_cast("int"))
    )


def time_zone_or_null(name: Column) -> Column:
    """Return ``name`` if it is a valid time zone name, otherwise null."""
    probe = concat(lit("2000-01-01 00:00:00 "), name).try_cast("timestamp")
    return when(name.rlike(r"^[A-Za-z][\w/+-]*\z") & probe.isNotNull(), name)


def to_local_time(time: Column, zone: Column) -> Column:
    """Convert UTC to DST-aware local time. Validate ``zone`` with :func:`time_zone_or_null` first."""
    return convert_timezone(lit("UTC"), zone, time)


def truncate_to_day(time: Column) -> Column:
    return time.cast("date")


def truncate_to_month(time: Column) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(time), "month")


def month_index(time: Column) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return 12 * year(truncate_to_day(time)) + F.month(truncate_to_day(time))


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(truncate_to_day(time))


def season(time: Column) -> Column:
    """Return the season name. Null timestamps map to Winter to match the published reports."""
    month = F.month(truncate_to_day(time))
    season_name = lit(WINTER)
    for label, (start_month, end_month) in SEASON_MONTHS.items():
        season_name = when(month.between(start_month, end_month), label).otherwise(
            season_name
        )
    return season_name


def microseconds_between(earlier: Column, later: Column) -> Column:
    return call_function("div", later - earlier, expr("INTERVAL '0.000001' SECOND"))


def elapsed(earlier: Column, later: Column, unit_seconds: int = 1) -> Column:
    """Return the fractional duration between two timestamps in a unit such as :data:`HOUR`."""
    return microseconds_between(earlier, later) / (unit_seconds * 1e6)


def epoch_microseconds(time: Column) -> Column:
    return microseconds_between(timestamp_literal("1970-01-01"), time)


def _parse_timestamp(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
