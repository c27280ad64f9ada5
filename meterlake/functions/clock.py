"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts readings
during daylight saving time transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod, trunc, weekday

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_literal(value: date) -> Column:
    """Return a date literal."""
    return lit(value.isoformat()).cast("date")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_micros``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def slot_start_micros(timestamp: Column | str, minutes: int) -> Column:
    """Floor ``timestamp`` to a multiple of ``minutes`` and return it as epoch microseconds."""
    micros = to_micros(timestamp)
    return micros - pmod(micros, lit(minutes * MICROS_PER_MINUTE))


def slot_start(timestamp: Column | str, minutes: int) -> Column:
    """Floor ``timestamp`` to a multiple of ``minutes``."""
    return from_micros(slot_start_micros(timestamp, minutes))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(day, "month")


def is_weekend(day: Column) -> Column:
    """Return whether ``day`` is a Saturday or Sunday."""
    return weekday(day) >= 5
