"""Date and time arithmetic that is independent of the session time zone."""

import time
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    trunc,
    try_multiply,
    try_subtract,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the source tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def now_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def timestamp_ntz_lit(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, converting a timezone-aware value to UTC first."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds.

    Uses interval arithmetic, because ``timestampdiff`` would convert through the session time
    zone and shift timestamps that fall in a daylight saving gap.
    """
    return call_function(
        "div", timestamp - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``, returning null on 64-bit overflow."""
    return try_subtract(value, pmod(value, lit(width)))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def utc_day(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))


def event_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp for watermarking, or null if out of range."""
    return timestamp_micros(try_multiply(millis, lit(1000)))


def month_start(timestamp: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` or date to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")
