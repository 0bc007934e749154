"""Epoch numbers, event times and text timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, 'T' or a space, hours and minutes, optional
# seconds and fraction, optional zone ('Z' or an offset).
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Largest epoch-millisecond magnitude whose microseconds fit in a long.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def seconds_to_millis(col: Column | str) -> Column:
    """Epoch seconds (double) to a long of milliseconds, rounded half up."""
    return F.round(_col(col) * F.lit(1000)).try_cast("long")


def epoch_micros_to_millis(ts: Column | str) -> Column:
    """A timestamp to a long of epoch milliseconds, rounded half up."""
    return F.floor((F.unix_micros(_col(ts)) + F.lit(500)) / F.lit(1000)).cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as a double of epoch seconds."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def epoch_to_timestamp(col: Column | str, unit: str = "ms") -> Column:
    """An epoch number to an event time.

    ``unit`` is ``'ms'`` for a long of milliseconds or ``'s'`` for seconds;
    it is never guessed from the value.
    """
    c = _col(col)
    if unit == "s":
        c = seconds_to_millis(c)
    elif unit != "ms":
        raise ValueError(f"unknown time unit {unit!r}")
    return F.when(F.abs(c) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(c))


def load_time(now: _dt.datetime | None = None) -> Column:
    """Processing time for load-time columns; a fixed literal when ``now`` is given."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")


def parse_iso_timestamp(col: Column | str) -> Column:
    """ISO-8601 date-time text to a timestamp, UTC when the text has no zone.

    Other text, such as ``dd/mm/yyyy hh:mm`` or a bare date, gives null.
    """
    c = _col(col)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))
