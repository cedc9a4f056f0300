"""Time helpers: integer microseconds, UTC calendar dates and date globs.

All event arithmetic is done on ``unix_micros`` longs, which are independent of
the session time zone; ages are floored only after subtracting microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def from_micros(us) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(_col(us))


def utc_date_text(ts) -> Column:
    """``yyyy-MM-dd`` of a timestamp's UTC calendar day, whatever the session zone."""
    day = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day).cast("string")


def glob_to_like(glob: str) -> str:
    """Translate a shell glob (``*`` any text, ``?`` one character) to a SQL LIKE pattern."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def matches_glob(text, glob: str) -> Column:
    """True where ``text`` matches the shell glob."""
    return _col(text).like(glob_to_like(glob))


def glob_time_bounds(glob: str) -> tuple[int, int] | None:
    """Epoch-microsecond range ``[lo, hi)`` implied by a date glob's literal prefix.

    Only a whole leading year (``2026...``) or year-month (``2026-03...``) is
    used. The bound is implied by the glob, so adding it as a plain timestamp
    range changes no result but lets the Parquet reader skip row groups.
    """
    prefix = glob
    for i, ch in enumerate(glob):
        if ch in "*?[":
            prefix = glob[:i]
            break
    if len(prefix) >= 7 and prefix[:4].isdigit() and prefix[4] == "-" and prefix[5:7].isdigit():
        year, month = int(prefix[:4]), int(prefix[5:7])
        if not 1 <= month <= 12:
            return None
        lo = _dt.datetime(year, month, 1, tzinfo=_dt.timezone.utc)
        hi = _dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=_dt.timezone.utc)
    elif len(prefix) >= 4 and prefix[:4].isdigit():
        year = int(prefix[:4])
        if year < 1 or year > 9998:
            return None
        lo = _dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc)
        hi = _dt.datetime(year + 1, 1, 1, tzinfo=_dt.timezone.utc)
    else:
        return None
    return to_micros(lo), to_micros(hi)


def in_date_glob(ts, glob: str) -> Column:
    """True where the UTC date of timestamp ``ts`` matches ``glob`` (plus a pushable range)."""
    cond = matches_glob(utc_date_text(ts), glob)
    bounds = glob_time_bounds(glob)
    if bounds is not None:
        lo, hi = bounds
        cond = (_col(ts) >= F.timestamp_micros(F.lit(lo))) & (_col(ts) < F.timestamp_micros(F.lit(hi))) & cond
    return cond


def to_micros(value) -> int:
    """Microseconds since the epoch of a Python datetime (naive means UTC)."""
    if isinstance(value, (int, float)):
        return int(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
