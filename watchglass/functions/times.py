"""Epoch-millisecond arithmetic. All times are UTC, regardless of the session time zone."""

from __future__ import annotations

import calendar
import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    pmod,
    replace,
    substring_index,
    unix_date,
    unix_millis,
    when,
)

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def epoch_ms(timestamp: str) -> int:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` setting to epoch milliseconds, or raise ValueError if invalid."""
    return calendar.timegm(time.strptime(timestamp, "%Y-%m-%d %H:%M:%S")) * SECOND


def ingest_ms() -> Column:
    return unix_millis("ingest_time")


def event_ms() -> Column:
    """Return a payment's or complaint's event time: business time, else record time, else ingest time."""
    business_ms = col("timestamp_ms")
    record_ms = col("ts_ms")
    return (
        when(business_ms > 0, business_ms)
        .when(record_ms > 0, record_ms)
        .otherwise(ingest_ms())
    )


def event_time_source() -> Column:
    """Return the name of the column that :func:`event_ms` uses."""
    return (
        when(col("timestamp_ms") > 0, "timestamp_ms")
        .when(col("ts_ms") > 0, "ts_ms")
        .otherwise("ingest_time")
    )


def floor_to(ms: Column, period: int | Column) -> Column:
    return ms - pmod(ms, lit(period))


def ceil_to(ms: Column, period: int) -> Column:
    return floor_to(ms + (period - 1), period)


def is_night(ms: Column) -> Column:
    """Return whether the time is between 22:00 (inclusive) and 05:00 (exclusive)."""
    time_of_day = pmod(ms, lit(DAY))
    return (time_of_day >= 22 * HOUR) | (time_of_day < 5 * HOUR)


def parse_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` to epoch milliseconds at midnight, or return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}\z"),
        unix_date(text.try_cast("date")).cast("long") * DAY,
    )


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to epoch milliseconds, or return null if invalid."""
    seconds = (text.try_cast("timestamp_ntz") - _epoch()).cast("long")
    return when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), seconds * SECOND)


def parse_minute(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` to epoch milliseconds, or return null if invalid."""
    return parse_time(concat(text, lit(":00")))


def time_text(ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``, truncating to the second."""
    return (_epoch() + expr("INTERVAL '0.001' SECOND") * floor_to(ms, SECOND)).cast(
        "string"
    )


def partition_day(ms: Column) -> Column:
    """Format epoch milliseconds as a ``yyyyMMdd`` daily partition value."""
    return replace(substring_index(time_text(ms), " ", 1), lit("-"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
