"""Arithmetic on ``timestamp_ntz`` values, where every day has 24 hours in any session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    make_dt_interval,
    signum,
    unix_micros,
    year,
)

MICROSECONDS_PER_HOUR = 3_600_000_000

_UNIX_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(_UNIX_EPOCH) + unix_micros(timestamp) * expr(
        _MICROSECOND
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    # Subtract directly because timestamp_diff depends on the session time zone.
    return (end - start).cast("long")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Convert whole elapsed seconds to hours, rounded half away from zero to two decimals."""
    seconds = elapsed_seconds(start, end)
    # Round in units of 36 seconds (0.01 hours) to avoid floating-point error on exact ties.
    hundredths = ((seconds + signum(seconds) * 18) / 36).cast("long")
    return hundredths / 100


def year_difference(start: Column, end: Column) -> Column:
    """Return the difference in calendar years, ignoring month and day."""
    return (year(end) - year(start)).cast("long")


def add_hours(start: Column, hours: int) -> Column:
    """Add the given number of hours to ``start``."""
    return start + make_dt_interval(hours=lit(hours))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp - timestamp_ntz_literal(_UNIX_EPOCH), expr(_MICROSECOND)
    )
