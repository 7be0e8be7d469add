"""Expressions for dates and timezone-naive timestamps.

Card readers record local time without a time zone. These expressions avoid Spark's ``date_trunc``,
``unix_timestamp`` and ``timestampdiff``, which would apply the session time zone and shift values
around daylight saving time (DST) transitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapmart.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000

_SATURDAY = 5


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def midnight_literal(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal that allows Parquet predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or Sunday, or null for null input."""
    return F.weekday(date_of(day)) >= _SATURDAY


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_of(day), F.weekday(date_of(day)))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_of(day), "month")


def minutes_interval(minutes: int | Column) -> Column:
    """Return an interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def floor_to_minutes(timestamp: ColumnOrName, step: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step`` minutes since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    return date_of(timestamp).cast("timestamp_ntz") + minutes_interval(
        minute_of_day - minute_of_day % step
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_to_minutes(timestamp, 60)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL '0.000001' SECOND")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
