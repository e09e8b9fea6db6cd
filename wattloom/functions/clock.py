"""Date and time arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Several Spark datetime functions convert through the session time zone, which shifts hours around
DST transitions. These expressions avoid them, so results are independent of the session time zone.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_add,
    expr,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def moment(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive datetime."""
    if value.tzinfo:
        raise ValueError(f"{value} carries a zone; pass UTC times without one")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def hours(num_hours: Column | int) -> Column:
    """Return an interval of `num_hours` hours."""
    return expr("INTERVAL 1 HOUR") * num_hours


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of hours between two hour-aligned timestamps."""
    return (_to_column(end) - _to_column(start)).cast("interval hour").cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch."""
    return hours_between(moment(EPOCH), timestamp)


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Convert hours since the Unix epoch to a timestamp."""
    return moment(EPOCH) + hours(_to_column(epoch_hour))


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(time).cast("date")


def month_of(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(time), "month")


def is_on_dates(time: str, dates: Iterable[date]) -> Column:
    """Check whether a date or timestamp column falls on any of the given dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return expr(f"date({time}) IN ({date_literals})") if date_literals else lit(False)


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(day) >= calendar.SATURDAY.value


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a TIMESTAMP_NTZ at midnight."""
    return _to_column(day).cast("timestamp_ntz")


def to_local_time(timestamp: Column | str, timezone: Column | str) -> Column:
    """Convert a UTC timestamp to local time in the given IANA time zone."""
    return convert_timezone(lit("UTC"), _to_column(timezone), timestamp)


def day_duration(day: Column | str, timezone: Column | str) -> Column:
    """Return the exact interval from midnight on a local date to the next midnight."""
    start, end = (
        convert_timezone(_to_column(timezone), lit("UTC"), start_of_day(boundary))
        for boundary in (day, date_add(day, 1))
    )
    return end - start


def hours_in_day(day: Column | str, timezone: Column | str) -> Column:
    """Return the number of whole hours in a local date: 23 or 25 on a one-hour DST transition, otherwise 24."""
    return day_duration(day, timezone).cast("interval hour").cast("bigint")


def ntz_to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the equivalent time-zone-aware timestamp."""
    return timestamp_seconds(seconds_between(moment(EPOCH), timestamp))


def instant_to_ntz(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC TIMESTAMP_NTZ, truncated to the second."""
    return moment(EPOCH) + expr("INTERVAL 1 SECOND") * unix_seconds(instant)
