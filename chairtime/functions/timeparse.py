"""Strict wall-clock parsing and minute arithmetic.

Export times are text ``YYYY-MM-DD HH:MM:SS`` with no zone. They are parsed into
``TIMESTAMP_NTZ`` so that month, weekday and hour are the wall-clock values,
independent of the session time zone. Anything else (other layouts, impossible
dates, ``N/A``, empty text) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_LOCAL_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _make_ntz(text: Column, has_seconds: Column | None = None) -> Column:
    seconds = F.substring(text, 18, 2).cast("int")
    if has_seconds is not None:
        seconds = F.when(has_seconds, seconds).otherwise(F.lit(0))
    return F.call_function(
        "try_make_timestamp_ntz",
        F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"), F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"), seconds)


def parse_wall_clock(c) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text -> TIMESTAMP_NTZ, null when malformed or impossible."""
    text = _col(c)
    return F.when(text.rlike(WALL_CLOCK_RE), _make_ntz(text))


def parse_iso_local(c) -> Column:
    """ISO local date-time ``YYYY-MM-DDTHH:MM[:SS]`` -> TIMESTAMP_NTZ, else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_LOCAL_RE), _make_ntz(text, F.length(text) == 19))


def floor_minutes(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, floored (30 s early is -1)."""
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(seconds / F.lit(60)).cast("long")


def fractional_minutes(start, end) -> Column:
    """Minutes from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("double") / F.lit(60.0)


def hour_bucket(ts) -> Column:
    """Hour div 4 times 4: 0, 4, ..., 20."""
    return (F.floor(F.hour(_col(ts)) / F.lit(4)) * F.lit(4)).cast("int")


def year_month(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def weekday_monday0(ts) -> Column:
    return F.weekday(_col(ts)).cast("int")
