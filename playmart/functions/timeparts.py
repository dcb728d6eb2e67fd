"""Epoch-millisecond conversions and calendar parts.

Event times are epoch milliseconds. All timestamps produced here are
zone-less (``TIMESTAMP_NTZ``) UTC wall-clock values computed by interval
arithmetic from the epoch, so no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch() -> Column:
    return F.expr(_EPOCH)


def whole_seconds(ts_millis: Column) -> Column:
    """Epoch milliseconds to whole seconds, truncating toward zero."""
    return F.call_function("div", ts_millis, F.lit(1000))


def start_time(ts_millis: Column) -> Column:
    """The play start time: epoch plus the whole seconds of ``ts``."""
    return F.timestamp_add("SECOND", whole_seconds(ts_millis), epoch())


def millis_timestamp(ts_millis: Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", ts_millis, epoch())


def utc_date(ts_millis: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return millis_timestamp(ts_millis).cast("date")


def weekday(ts: Column) -> Column:
    """Day of week, 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - 1


def calendar_parts(ts: Column) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday of a timestamp."""
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday(ts).alias("weekday"),
    ]


def iso_week_monday(day: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_trunc("week", day.cast("timestamp_ntz")).cast("date")
