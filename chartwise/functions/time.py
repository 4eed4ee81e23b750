"""Time arithmetic on zone-free timestamps.

All expressions work on ``timestamp_ntz`` without consulting the session
time zone, so an hour bucket or an elapsed time never shifts around a
daylight-saving change. Zoned timestamps are converted to zone-free ones
first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def _epoch() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz(c: Column | str) -> Column:
    return _col(c).cast("timestamp_ntz")


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts`` (zone-free)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _ntz(ts))


def hour_bucket(ts: Column | str) -> Column:
    """``ts`` truncated to the start of its hour, as ``timestamp_ntz``."""
    us = micros_since_epoch(ts)
    floored = us - F.pmod(us, F.lit(_MICROS_PER_HOUR))
    return F.timestamp_add("MICROSECOND", floored, _epoch())


def hour_index(ts: Column | str) -> Column:
    """Whole hours from the epoch to the hour of ``ts`` (a ``bigint``).

    Consecutive hours differ by one, which makes it a natural order key for
    range frames and gap arithmetic.
    """
    us = micros_since_epoch(ts)
    return ((us - F.pmod(us, F.lit(_MICROS_PER_HOUR))) / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def hour_from_index(idx: Column | str) -> Column:
    """Inverse of :func:`hour_index`."""
    return F.timestamp_add("HOUR", _col(idx), _epoch())


def day_index(d: Column | str) -> Column:
    """Days from 1970-01-01 to date ``d``."""
    return F.datediff(_col(d).cast("date"), F.lit(_dt.date(1970, 1, 1)))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional hours from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _ntz(start), _ntz(end)) / F.lit(float(_MICROS_PER_HOUR))


def shift_hours(ts: Column | str, hours: float | int | Column) -> Column:
    """``ts`` moved by ``hours`` (negative moves back), zone-free."""
    if isinstance(hours, Column):
        return F.timestamp_add("MICROSECOND", (hours * _MICROS_PER_HOUR).cast("bigint"), _ntz(ts))
    return F.timestamp_add("MICROSECOND", F.lit(int(round(hours * _MICROS_PER_HOUR))), _ntz(ts))


def age_at(ts: Column | str, anchor_year: Column | str, anchor_age: Column | str) -> Column:
    """Age in whole years at ``ts`` from an anchor year and the age at that year."""
    return F.year(_col(ts)) - _col(anchor_year) + _col(anchor_age)


def date_as_midnight(d: Column | str) -> Column:
    """A date read as the zone-free timestamp of its midnight."""
    return _col(d).cast("timestamp_ntz")
