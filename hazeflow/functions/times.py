"""Tumbling window helpers and UTC calendar fields.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DEFAULT_WINDOW_SIZE = timedelta(minutes=30)


def default_grace(size: timedelta) -> timedelta:
    """Return the grace period that accepts late readings until one day after the window start."""
    return max(DAY - size, timedelta(0))


DEFAULT_GRACE_PERIOD = default_grace(DEFAULT_WINDOW_SIZE)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift ``ts`` by ``duration`` of elapsed time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def window_start(ts: Column | str, size: timedelta = DEFAULT_WINDOW_SIZE) -> Column:
    """Return the start of the epoch-aligned window containing ``ts``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(size)))
    )


def window_end(ts: Column | str, size: timedelta = DEFAULT_WINDOW_SIZE) -> Column:
    """Return the exclusive end of the epoch-aligned window containing ``ts``."""
    return shift_timestamp(window_start(ts, size), size)


def window_index(ts: Column | str, size: timedelta = DEFAULT_WINDOW_SIZE) -> Column:
    """Return the index of the window containing ``ts``, counted from the epoch."""
    return F.call_function(
        "div", F.unix_micros(window_start(ts, size)), F.lit(to_micros(size))
    )


def window_start_from_index(
    index: Column, size: timedelta = DEFAULT_WINDOW_SIZE
) -> Column:
    """Return the start of the window at ``index``; the inverse of :func:`window_index`."""
    return F.timestamp_micros(index.cast("bigint") * to_micros(size))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(window_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(window_index(ts, HOUR), F.lit(24)).cast("int")


def utc_month_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC month."""
    return window_start_from_index(F.unix_date(F.trunc(utc_day(ts), "month")), DAY)
